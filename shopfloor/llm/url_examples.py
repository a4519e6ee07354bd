"""Labelled addresses to train the address filter with, put together by a rule from two lists of words.

A host name joins two words of one list. Prefixes, top-level domains, paths
and the words in ``EITHER`` occur with both labels, so they decide nothing.
All addresses are made up.
"""

from __future__ import annotations

from random import Random

# Words in the names of sites to block: gambling, pill sellers, adult sites, advertising and trackers, easy money, stolen software.
BLOCKED = """
casino poker roulette jackpot slots betting bets bingo lottery gambling
pills viagra pharma meds steroids diet
adult porn xxx sexy escort cams nude dating
ads adserver banner popup tracker track pixel click spam seo backlinks
loans payday prize winner giveaway crypto cash
warez torrent crack keygen cheats
""".split()
# Words in the names of ordinary sites.
ORDINARY = """
library museum school college university science physics chemistry biology history geography music theatre orchestra
weather garden flower forest mountain river harbour island village city country travel railway airport bicycle hiking
kitchen recipe bread coffee cheese orchard farm market bakery restaurant
news journal magazine letters reading writing author poetry language dictionary archive
doctor hospital nursing dental health fitness football tennis swimming sailing chess
software computer network database compiler engineering electric building carpenter architect furniture
family children mother father teacher student parents community council government parliament justice insurance bank
painting photo camera film fashion clothing leather jewellery pottery craft
""".split()
EITHER = "free online best top my the new world shop club info live".split()
PREFIXES = ("", "", "www.", "m.", "blog.", "news.")
ENDINGS = ("com", "org", "net", "info", "co.uk", "de", "fr", "es")
PATHS = ("", "/", "/index.html", "/en/{}", "/de/{}", "/fr/{}", "/es/{}", "/en/{}.html", "/{}/", "/page?id={}", "/archive/{}")


def labelled_urls(rows: int = 3000, seed: int = 7) -> list[tuple[str, int]]:
    """So many addresses, each with whether to block it (1 or 0). As most sites are ordinary, only a quarter are to be blocked."""
    random, found = Random(seed), []
    for k in range(rows):
        words = ORDINARY if k % 4 else BLOCKED
        name = [random.choice(words), random.choice(random.choice((words, EITHER)))]
        random.shuffle(name)
        host = random.choice(PREFIXES) + random.choice(("-", "")).join(name) + "." + random.choice(ENDINGS)
        found.append((f"https://{host}{random.choice(PATHS).format(random.randrange(1000))}", int(k % 4 == 0)))
    return found

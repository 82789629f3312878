"""Allow or block web addresses: by rules on host and path first, by a learned model otherwise.

The model is a logistic regression on hashed character n-grams of host and path, trained from a
small table of labelled addresses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemaflow.llm.words import mixed, text_slices

#: Rules by host and path; the longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

GRAMS = (3, 4, 5)
#: Log-odds above which the model blocks an address: it must be fairly sure.
SURE = 0.5
BUCKETS = 1 << 18

#: Invented addresses of the kinds that public blocklists keep out, one kind a line: gambling, pharmacies without
#: prescription, adult content, dating, loans and schemes, fake goods, pirated software and films, trackers, bought links, phishing.
BLOCKED = """
royalcasino777.example/slots vegas-roulette.example/jackpot pokerstarz.example/bonus sportwetten24.example/quoten bingo-lotto.example/gamble
viagra-shop.example/buy rx-pharmacy.example/no-prescription slimming-pills.example/order cialis-generika.example/kaufen steroids-direct.example/cart
pornhut.example/videos nude-webcam.example/live xxx-amateur.example/gallery adultclips.example/free sexfilme.example/hd
hookup-singles.example/meet escort-girls.example/tonight flirt-dating.example/join milf-affair.example/chat
payday-loan.example/apply bitcoin-doubler.example/invest forex-profits.example/signals get-rich-quick.example/cash
replica-rolex.example/sale fake-handbags.example/discount outlet-luxury-cheap.example/deal
warez-keygen.example/download crackedsoft.example/serial torrentz-movies.example/stream free-apk-hack.example/mod
adserver.example/click trackingpixel.example/collect popunder-ads.example/banner clickbait-offers.example/redirect
buy-backlinks.example/seo linkfarm-directory.example/submit spamblog.example/links
account-verify-login.example/secure free-iphone-winner.example/claim prize-survey.example/win
""".split()
#: Invented addresses of ordinary pages, by kind as well: public bodies, news, learning, software, shops, hobbies, people, places.
ALLOWED = """
www.cityhall.example/services/water ministry-health.example/advice library.example/catalogue museum.example/exhibitions/history parliament.example/debates
dailynews.example/world/2024/story weather-today.example/forecast regional-paper.example/deportes radio.example/programme magazine.example/interviews
university.example/research/papers school.example/timetable encyclopedia.example/article/river dictionary.example/word science-journal.example/volume/12
docs.software.example/en/guide.html developer-blog.example/testing opensource.example/project/releases forum.linux.example/thread/9800
bookshop.example/fiction/3461 furniture.example/tables garden-tools.example/spades bakery.example/bread bicycles.example/repair
recipes.example/soup/1152 knitting.example/patterns chess-club.example/games birdwatching.example/spring photography.example/lenses
www.anderson.example/en/7715 blog.thornton.example/de/10442.html miller-family.example/fr/25930 m.hathersage.example/en/3301 stratton.example/es/412
northern-hills.example/walks harbour-hotel.example/rooms travel-notes.example/fr/paris railway.example/tickets island-ferry.example/en/6986.html
hospital.example/donors/faq theatre.example/autumn orchestra.example/concerts football-league.example/results architecture.example/houses
courthouse.example/hearings townhall.example/meetings country-market.example/stalls farmhouse.example/cheese music-school.example/lessons
teacher-training.example/courses history-society.example/lectures mountain-rescue.example/volunteers post-office.example/opening-hours
translation.example/spanish wildlife-trust.example/reserves astronomy.example/telescopes pottery.example/workshop church.example/choirbook
""".split()


def gram_buckets(addresses: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each slice of the addresses: the buckets of all n-grams, and where each address's begin (and the last ends)."""
    found = []
    for _, data, offsets in text_slices(addresses):
        letters, at, buckets = data.astype(np.uint64) + np.uint64(1), [], []
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for n in GRAMS:
            grams = np.full(max(len(data) - n + 1, 0), np.uint64(n))
            for k in range(n):
                grams = grams * np.uint64(1_000_003) + letters[k : k + len(grams)]
            within = owner[: len(grams)] == owner[n - 1 : n - 1 + len(grams)]
            buckets.append((mixed(grams) % np.uint64(BUCKETS)).astype(np.int64)[within])
            at.append(owner[: len(grams)][within])
        owners, buckets = np.concatenate(at), np.concatenate(buckets)
        order = np.argsort(owners, kind="stable")
        found.append((buckets[order], np.searchsorted(owners[order], np.arange(len(offsets)))))
    return found


def block_odds(addresses: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The log-odds that each address is to be blocked; 0 for one that is too short to have n-grams."""
    odds = [np.zeros(0)]
    for buckets, first in gram_buckets(addresses):
        sums = np.r_[0.0, np.cumsum(weights[buckets])]
        odds.append((sums[first[1:]] - sums[first[:-1]]) / np.sqrt(np.maximum(np.diff(first), 1)))
    return np.concatenate(odds)


def train_url_model(addresses: list[str], blocked: list[bool], steps: int = 300) -> np.ndarray:
    """Weights of the n-gram buckets, by gradient descent on the logistic loss with a small penalty."""
    (buckets, first), *more = gram_buckets(pa.array(addresses))
    assert not more, "the labelled table fits into one slice"
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    weights, target = np.zeros(BUCKETS), np.array(blocked, float)
    share = 1 / np.sqrt(np.maximum(sizes, 1))
    for _ in range(steps):
        odds = np.bincount(owner, weights[buckets], len(sizes)) * share
        error = target - 1 / (1 + np.exp(-odds))
        weights += np.bincount(buckets, (error * share)[owner], BUCKETS) - 1e-3 * weights
    return weights


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; and on up to ``?`` or ``#``."""
    part = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part[1]


def judge_urls(pages: DataFrame, rules: dict[str, str], weights: np.ndarray) -> DataFrame:
    """Per page (page_id, host, path, rule, verdict): the longest rule that fits its url, and allow or block.

    A rule is a host, which also stands for its subdomains, and the start of a path. Without a
    fitting rule the model judges and ``rule`` is null. A null url, or one without ``://``, has an
    empty host and path and is allowed unless a rule says otherwise. Other columns are ignored.
    """

    @F.arrow_udf("double")
    def odds(addresses: pa.Array) -> pa.Array:
        return pa.array(block_odds(addresses, weights))

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    rule = F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest_first), F.lit(None).cast("string"))
    ruled = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    host, path = host_and_path(F.col("url").cast("string"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", rule)
    return judged.withColumn("odds", odds(F.concat("host", "path"))).select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, F.when(F.col("odds") > SURE, "block").otherwise("allow")).alias("verdict")
    )

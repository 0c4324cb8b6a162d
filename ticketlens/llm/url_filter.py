"""URL filter: host rules first, then character models of accepted and rejected URLs.

Two Markov models give each character of a URL its probability after the
characters before it. Their order varies: a context of three characters leans
on the shorter ones the more, the less often it was seen (Witten-Bell
smoothing). A URL's score is the difference of its log-likelihoods under the
two models per character. The threshold is calibrated on URLs held out from
the models' counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ticketlens.llm.batches import text_slices, texts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: 32 symbols: a-z, one for all digits, four marks (_ counts as -), all else, and the edge of the URL.
SYMBOLS, EDGE, OTHER = 32, 31, 30
#: Characters that the next one depends on; the tables have SYMBOLS ** (CONTEXT + 1) entries.
CONTEXT = 3
#: One URL in so many is held out to calibrate the threshold.
HELD_OUT = 5

#: Host rules: (host and path, verdict). A rule fits subdomains too.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Whole words of host names that hardly any other site has, by the kinds of sites that web corpora usually leave out.
UNWANTED = {
    "adult": ["porn", "porno", "xxx", "hentai", "milf", "nudes", "camgirls", "escorts", "erotic", "sexcam"],
    "gambling": ["casino", "casinos", "poker", "roulette", "jackpot", "blackjack", "sportsbook", "betting", "slots"],
    "medicines": ["viagra", "cialis", "levitra", "tramadol", "xanax", "pills", "steroids"],
    "pirated copies": ["warez", "torrents", "keygen", "nulled", "cracked", "putlocker"],
    "dubious offers": ["payday", "replicas", "followers", "clickbait", "popunder", "adserver"],
}
#: Words of ordinary sites, for the examples of accepted URLs.
ORDINARY = ["library", "museum", "school", "garden", "weather", "science", "history", "cooking", "travel", "music",
            "hospital", "journal", "village", "theatre", "football", "software", "recipes", "university", "railway", "books"]


def example_urls() -> list[tuple[str, bool]]:
    """URLs (host and path) of both kinds with whether they are accepted, composed of typical words; no real site is meant.

    Both kinds have the same endings, so that these make no difference.
    """
    unwanted = [w for words in UNWANTED.values() for w in words]
    ends = ["com", "net", "org", "info"]
    rejected = [f"{lead}{word}.{end}/{path}" for word in unwanted for end, lead, path in zip(
        ends, ["best-", "free", "www.", "online-"], ["", f"free-{word}", "bonus/signup", f"cheap/{word}-online.html"])]
    accepted = [f"{lead}{word}.{end}/{path}" for word in ORDINARY for end, lead, path in zip(
        ends, ["the-", "city", "www.", "our-"], ["", f"about-{word}", "news/archive", f"guide/{word}-today.html"])]
    return [(u, False) for u in rejected] + [(u, True) for u in accepted]


def is_unwanted(host: Column) -> Column:
    """Whether one of the host's words, between dots, hyphens and digits, marks an unwanted site."""
    words = [F.lit(w) for kind in UNWANTED.values() for w in kind]
    return F.arrays_overlap(F.split(host, r"[-._0-9]+"), F.array(*words))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def first_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _codes() -> np.ndarray:
    codes = np.full(256, OTHER, np.int64)
    for i, c in enumerate(LOWER):
        codes[ord(c)] = codes[ord(c.upper())] = i
    codes[[ord(c) for c in "0123456789"]] = 26
    for i, c in enumerate("./-"):
        codes[ord(c)] = 27 + i
    codes[ord("_")] = codes[ord("-")]
    codes[0] = EDGE
    return codes


CODES = _codes()


def contexts(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every character of every URL (and its end): the table entry of it and its context; and each URL's count."""
    coded = [u.encode().replace(b"\0", b"?") for u in urls]
    lengths = np.array([len(u) + 1 for u in coded], np.int64)
    edge = b"\0" * CONTEXT
    symbols = CODES[np.frombuffer(edge + edge.join(coded) + edge, np.uint8)]
    entry = np.zeros(len(symbols) - CONTEXT, np.int64)
    for i in range(CONTEXT + 1):
        entry = entry * SYMBOLS + symbols[i:len(symbols) - CONTEXT + i]
    # A URL's characters and its first edge follow the edges before it.
    starts = np.cumsum(lengths - 1 + CONTEXT) - (lengths - 1 + CONTEXT)
    at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    return entry[at], lengths


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Smoothed log-probability of each table entry's last character after the ones before it."""
    likely = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(CONTEXT + 1):
        seen = counts.reshape(-1, SYMBOLS ** order, SYMBOLS).sum(axis=0).astype(float)
        kinds = np.count_nonzero(seen, axis=1, keepdims=True)
        shorter = np.tile(likely.reshape(-1, SYMBOLS), (SYMBOLS if order else 1, 1))
        total = seen.sum(axis=1, keepdims=True) + kinds
        likely = np.where(total > 0, (seen + kinds * shorter) / np.maximum(total, 1), shorter)
    return np.log(likely).ravel()


class UrlModel:
    """Per table entry, how much more likely a character is in accepted URLs; and the calibrated threshold."""

    def __init__(self, gain: np.ndarray, threshold: float = 0.0):
        self.gain, self.threshold = gain.astype(np.float32), threshold

    def scores(self, urls: list[str]) -> np.ndarray:
        entries, lengths = contexts(urls)
        return np.add.reduceat(self.gain[entries], np.cumsum(lengths) - lengths) / lengths if urls else np.empty(0)


def score_urls(url: Column, model: UrlModel) -> Column:
    """The log-likelihood difference per character; a null or empty URL has that of its end alone."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # SYMBOLS ** (CONTEXT + 1) floats: 4 MB

    @pandas_udf(DoubleType())
    def score(urls: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores([u or "" for u in urls]), dtype=float)

    return score(url)


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Fit both models on all of ``labelled`` (url, accepted boolean) and calibrate their threshold.

    The threshold is the middle of the score range where the share of accepted
    URLs kept plus that of rejected URLs dropped is highest, over the URLs held
    out. Without rows of both kinds every URL scores 0 and passes.
    """
    def count(batches):
        for piece in text_slices(batches, "url"):
            accepted = piece.column("accepted").to_numpy(zero_copy_only=False)
            entries, lengths = contexts(texts(piece, "url"))
            found, n = np.unique(entries * 2 + np.repeat(accepted, lengths), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["entry", "n"])

    labelled = labelled.where("accepted is not null").select("url", "accepted")
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    rows = labelled.where(~held).mapInArrow(count, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n"))
    counts = np.zeros(2 * SYMBOLS ** (CONTEXT + 1), np.int64)
    for entry, n in rows.collect():  # at most one row for each table entry and kind
        counts[entry] = n
    rejected, accepted = counts[0::2], counts[1::2]
    if not rejected.any() or not accepted.any():
        return UrlModel(np.zeros(SYMBOLS ** (CONTEXT + 1)))
    model = UrlModel(log_likelihoods(accepted) - log_likelihoods(rejected))
    score = F.round(score_urls(F.col("url"), model), 2)
    bins = (labelled.where(held).groupBy(score.alias("score"))
            .agg(F.sum(F.col("accepted").cast("long")), F.sum((~F.col("accepted")).cast("long"))).collect())
    if bins:
        score, kept, dropped = np.array(sorted(map(tuple, bins)), float).T
        # Below each score: rejected URLs dropped less accepted ones lost.
        gain = np.cumsum(dropped) / max(1, dropped.sum()) - np.cumsum(kept) / max(1, kept.sum())
        best = int(np.argmax(gain))
        model.threshold = float(score[best] + score[min(best + 1, len(score) - 1)]) / 2 if gain[best] > 0 else score[0]
    return model


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: UrlModel) -> DataFrame:
    """Each row's page_id, host, path, rule, verdict and score.

    The longest rule that fits decides; without one the URL passes if its
    score reaches the model's threshold. A null URL, or one without ``://``,
    has an empty host and path and is judged as such. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = first_rule(F.col("host"), F.col("path"), rules)
    scored = parts.select("page_id", "host", "path", rule.alias("rule"), says.alias("says"),
                          score_urls(F.concat("host", "path"), model).alias("score"))
    own = F.when(F.col("score") >= model.threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("says", own).alias("verdict"), "score")


def known_urls(pages: DataFrame) -> DataFrame:
    """URLs to learn from (url, accepted): all pages, judged by the words of their hosts, and examples of both kinds."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select(host.alias("host"), path.alias("path"))
    known = parts.select(F.concat("host", "path").alias("url"), (~is_unwanted(F.col("host"))).alias("accepted"))
    return known.union(pages.sparkSession.createDataFrame(example_urls(), "url string, accepted boolean"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's URL by the rules and by a model learnt from all pages and from examples."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return judge_urls(pages, RULES, fit_url_model(known_urls(pages)))

"""Judge page addresses by host rules and, where none fits, by two character language models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackdensity.llm.tables import read_table, saved

ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789.-/?"  # any other character counts as one more
SIZE = len(ALPHABET) + 1
# (host, start of the path, verdict); a rule fits the host and all its subdomains.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Words in host names of sites that a text corpus does without, and words that mark a host as accepted beside them.
REJECTED_SITES = """
    bet bets betting bingo blackjack bookmaker casino casinos gamble gambling jackpot lotto poker roulette slots sportsbook wager
    adult camgirls erotic escort escorts hentai milf nude nudes porn porno pornstar sex sexcam xxx
    cialis levitra pills steroids tramadol viagra xanax
    cashadvance fastcash loan loans payday
    ads adserver clickbait popads popunder spam spammer
    crack cracked keygen replica replicas warez""".split()
ACCEPTED_SITES = "awareness counselling education government hospital journalism library literacy museum prevention recovery research university".split()


def known_sites(spark: SparkSession) -> DataFrame:
    """The words above as a table of examples: ``site, rejected``."""
    site = lambda words, rejected: spark.range(1).select(F.explode(F.split(F.lit(" ".join(words)), " ")).alias("site"), F.lit(rejected).alias("rejected"))
    return site(REJECTED_SITES, True).union(site(ACCEPTED_SITES, False))


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule (host and path together) and its verdict; null where none fits."""
    by_length = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for h, p, v in reversed(by_length):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        name, verdict = F.when(fits, h + p).otherwise(name), F.when(fits, v).otherwise(verdict)
    return name, verdict


def trigrams(addresses: DataFrame) -> DataFrame:
    """A row per character of each ``address``: it and the two before it as one ``code`` below ``SIZE ** 3``."""
    coded = F.transform(F.split(F.lower("address"), ""), lambda c: F.instr(F.lit(ALPHABET), c))
    # Generating the array as a row makes it a value that the next step reads, not one it computes for each character.
    arrays = addresses.select("address", "rejected", F.explode(F.array(F.concat(F.array(F.lit(0), F.lit(0)), coded))).alias("codes"))
    return arrays.select("address", "rejected", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("codes") - 3),
        lambda i: F.get("codes", i) * SIZE * SIZE + F.get("codes", i + 1) * SIZE + F.get("codes", i + 2))).alias("code"))


def trigram_ratios(addresses: DataFrame, prior: float = 4.0) -> DataFrame:
    """``(code, ratio)`` for all ``SIZE ** 3`` trigrams: log of accepted over rejected probability of the last character.

    Each model falls back by how often it saw a context: a character's probability after two
    others is blended with that after one, and that with its plain frequency, the shorter
    context counting as much as ``prior`` observations.
    """
    seen = saved(trigrams(addresses).groupBy("code").agg(
        F.count_if("rejected").alias("n_bad"), F.count_if(~F.col("rejected")).alias("n_good")), "trigrams")
    table = addresses.sparkSession.range(SIZE ** 3).withColumnRenamed("id", "code").join(seen, "code", "left").na.fill(0)
    last, before, context = F.col("code") % SIZE, F.floor(F.col("code") / SIZE) % SIZE, F.floor(F.col("code") / SIZE)
    table = table.select("*", last.alias("c"), before.alias("b"), context.alias("ab"))
    total = table.agg(F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad")).first()

    def log_probability(side: str) -> Column:
        n = lambda *keys: F.sum(side).over(Window.partitionBy(*keys))
        plain = (n("c") + 1) / (total[side] + SIZE)
        after_one = (n("b", "c") + prior * plain) / (n("b") + prior)
        return F.log((F.col(side) + prior * after_one) / (n("ab") + prior))

    return table.select("code", (log_probability("n_good") - log_probability("n_bad")).alias("ratio"))


def marked_addresses(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """Distinct addresses (host and path) and whether the longest example that fits their host is a rejected one.

    An example fits if it is a word of the host, the host itself or a domain above it.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sites = urls.where("host <> ''").select(F.concat("host", "path").alias("address"), "host").distinct().select(
        "address", F.explode(F.array_distinct(F.concat(domains, F.split("host", r"[^a-z0-9]+")))).alias("site"))
    fits = F.when(F.col("rejected").isNotNull(), F.struct(F.length("site").alias("length"), (~F.col("rejected")).alias("accepted")))
    return sites.join(examples.select("site", "rejected"), "site", "left").groupBy("address").agg(F.max(fits).alias("best")).select(
        "address", F.coalesce(~F.col("best.accepted"), F.lit(False)).alias("rejected"))


def address_scores(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """Distinct addresses with their mean log-likelihood ratio and whether the examples mark them as rejected."""
    addresses = saved(marked_addresses(urls, examples), "addresses")
    ratios = saved(trigram_ratios(addresses), "ratios")  # SIZE ** 3 rows, whatever the input
    return saved(trigrams(addresses).join(F.broadcast(ratios), "code").groupBy("address", "rejected").agg(
        F.avg("ratio").alias("score")), "scores")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES,
                examples: DataFrame | None = None, accepted_loss: float = 0.02) -> DataFrame:
    """Allow or block every page by its address.

    The longest fitting rule decides.  Elsewhere two smoothed character models do, one of the
    accepted and one of the rejected addresses in the table itself.  ``examples`` (``site, rejected``)
    has domains or host words in lower case, by default those of ``known_sites``; the longest that fits a
    host marks its addresses, and those of hosts without one count as accepted.  An address is blocked if its
    log-likelihood ratio per character lies below a threshold: halfway between the lowest accepted
    and the highest rejected scores (each but for ``accepted_loss``), or, if they overlap, at that
    share of the accepted ones.

    Returns ``page_id, host, path, rule, verdict, score``.  A null address, or one without
    ``://``, has an empty host and path and no score, and is allowed, as is everything while no
    rejected address is known.  Repeated rows stay repeated.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scores = address_scores(urls, known_sites(pages.sparkSession) if examples is None else examples)
    good = F.percentile_approx(F.when(~F.col("rejected"), F.col("score")), accepted_loss, 10_000)
    bad = F.percentile_approx(F.when(F.col("rejected"), F.col("score")), 1 - accepted_loss, 10_000)
    threshold = scores.agg(F.when(bad.isNotNull(), F.least(good, (good + bad) / 2)).alias("t")).first()["t"]
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    blocked = F.col("score") < F.lit(threshold).cast("double")
    return urls.withColumn("address", F.concat("host", "path")).join(scores, "address", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(blocked, "block").otherwise("allow")).alias("verdict"), "score")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for every address in ``pages``."""
    return filter_urls(read_table(spark, data_dir, "pages"))

"""Quality rules for documents, made stricter where their host keeps failing.

Every document is measured on its own text. Rule failures are then counted
for each host (the document's source), and each host's failure rate is shrunk
towards the common rate by a beta prior fitted to all hosts, so that a few bad
documents don't condemn a small host. A second set of limits, on symbols,
repeated lines and word length, holds on every host: the lower the host's
shrunk rate, the wider they are, up to SLACK. All measures are built-in
expressions over arrays, computed within the document's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.tables import WHITE, read, words, written

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Strict limits, as they hold on hosts with a rate of HOST_FAILURE_RATE or more.
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUP_LINE_SHARE = 0.3
MAX_MEAN_WORD_CHARS = 15
HOST_FAILURE_RATE = 0.5
SLACK = 1.5  # times the strict limits are allowed on a host without failures
SALTS = 16

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bound(value: Column, body) -> Column:
    """body(value) with value computed once for the row."""
    return F.transform(F.array(value), body)[0]


def _shifted(array: Column, by: int) -> Column:
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def repeated_window_words(words_: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of `window` (a power of two) words that the text holds twice or more.

    Window hashes are built by doubling, then sorted to find equal ones. Only
    texts with a repeat sort their positions too.
    """

    def paired(hashes: Column, by: int) -> Column:
        return _bound(hashes, lambda h: F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - by, F.lit(0))), _shifted(h, by), lambda a, b: F.xxhash64(a, b)))

    hashes = F.transform(words_, lambda w: F.xxhash64(w))
    by = 1
    while by < window:
        hashes, by = paired(hashes, by), by * 2

    def has_repeat(h: Column) -> Column:
        return F.size(F.array_distinct(h)) < F.size(h)

    def covered(h: Column) -> Column:
        """Sum, over positions of repeated windows, of the words up to the next such position or the window's end."""
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def positions(p: Column) -> Column:
            no = F.array(F.lit(None).cast(placed_type))
            before, after = F.concat(no, F.slice(p, 1, F.size(p) - 1)), _shifted(p, 1)
            twice = F.zip_with(F.zip_with(p, before, lambda a, b: F.struct(a["i"].alias("i"), (a["h"] == b["h"]).alias("twin"), a["h"].alias("h"))), after, lambda a, b: F.when(F.coalesce(a["twin"], F.lit(False)) | F.coalesce(a["h"] == b["h"], F.lit(False)), a["i"]))
            return F.sort_array(F.filter(twice, lambda i: i.isNotNull()))

        placed_type = "struct<h:bigint,i:int>"
        return _bound(_bound(placed, positions), lambda at: F.aggregate(F.zip_with(at, _shifted(at, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window))), F.lit(0), lambda s, x: s + x))

    return _bound(hashes, lambda h: F.when(has_repeat(h), covered(h)).otherwise(0)).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """The measures of a text by name; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    of_words = _bound(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).alias("repeated")))
    return {
        "of_words": of_words,
        "word_chars": F.length(F.translate(text, WHITE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
    }


def _beyond(slack: Column) -> Column:
    """Whether a measured document exceeds one of the strict limits times `slack`."""
    return (
        (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * slack * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_DUP_LINE_SHARE * slack * F.col("n_lines"))
        | (F.col("word_chars") > MAX_MEAN_WORD_CHARS * slack * F.col("n_words"))
    )


def measured(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns `keep` of every document with its measures and base verdict."""
    rows = docs.select(*keep, *(c.alias(n) for n, c in measures(F.col(text)).items()))
    rows = rows.select(*keep, F.col("of_words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("of_words.repeated").alias("n_repeat_words"), "n_lines")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("strict_failed", failed | _beyond(F.lit(1.0)))


def host_rates(rows: DataFrame, host: str, failed: str) -> DataFrame:
    """A row for each host with its documents, failures and shrunk failure rate.

    The prior beta(a, b) has the mean and, by the method of moments, the spread
    of the hosts' own rates beyond what chance gives hosts of their size.
    """
    hosts = written(rows.groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(failed).cast("long")).alias("f")), "quality-hosts")
    rate = F.col("f") / F.col("n")
    m, v, chance, k = hosts.agg(F.sum("f") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n")), F.count(F.lit(1))).first()
    if not k:
        return hosts.withColumn("rate", F.lit(0.0))
    spread = m * (1 - m)
    beyond = max(v - spread * chance, 1e-6)
    strength = max(spread / beyond - 1, 1.0) if spread else 1.0
    return hosts.withColumn("rate", (F.col("f") + m * strength) / (F.col("n") + strength))


def judged(rows: DataFrame, host: str) -> DataFrame:
    """`rows` with host_rate and `kept`.

    `rows` are read twice, first to count the hosts' failures. Each host's row is copied to a few salts, so that one host with a large
    share of all documents is spread over as many tasks.
    """
    rates = host_rates(rows, host, "strict_failed").select("host", F.col("rate").alias("host_rate"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("host_salt"))
    salted = rows.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    joined = salted.join(rates, F.col(host).eqNullSafe(F.col("host")) & (F.col("salt") == F.col("host_salt")), "left")
    slack = SLACK - (SLACK - 1) * F.least(F.col("host_rate") / HOST_FAILURE_RATE, F.lit(1.0))
    kept = ~F.col("base_failed") & ~_beyond(slack)
    return joined.withColumn("kept", kept).drop("salt", "host", "host_salt")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document.

    NULL and blank texts have no words and fail. Documents without a source
    form one host.
    """
    rows = written(measured(read(spark, folder, "documents"), "text", ["doc_id", "source"]), "quality-measures")
    return judged(rows, "source").select("doc_id", *MEASURES, "base_failed", "kept", "strict_failed", "host_rate")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns.

    Each row is judged by itself, whatever its doc_id, so repeated rows pass or
    fail together. NULL and blank texts fail; long ones are measured whole. Texts are
    measured once for the hosts and once more for the verdict, so that none is stored in between.
    """
    rows = docs.select("text", "source", F.struct(*docs.columns).alias("row"))
    return judged(measured(rows, "text", ["source", "row"]), "source").where("kept").select("row.*")

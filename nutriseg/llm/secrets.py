"""Find credentials in texts: by fixed patterns, and by two Markov models of characters.

One model describes random strings, the other ordinary identifiers and words. A token is
reported when it is far more likely under the first. Everything runs as Spark expressions;
only the models' character counts reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}"
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": TOKEN}
KINDS = [*PATTERNS]  # in the order in which spans with one start are listed
WORD = "[A-Za-z0-9+/_-]{4,}"
SIGNS = 66  # different characters a token can hold, and the start
CODES = 128


def running_totals(sizes: Column) -> Column:
    """The sum of an array up to each entry. Each round doubles the number of entries summed."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(sizes) + 1.0)).cast("int"))

    def add(sums: Column, power: Column) -> Column:
        earlier = F.slice(F.concat(F.array_repeat(F.lit(0), F.pow(F.lit(2), power).cast("int")), sums), 1, F.size(sums))
        return F.zip_with(sums, earlier, lambda x, y: x + y)

    return F.aggregate(rounds, sizes, add)


def with_matches(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by a column for each kind: what its pattern matches, left to right without overlaps, and where.

    ``ends`` counts characters. It follows from the sizes of the matches and of the
    pieces of text before them, so texts without a match are scanned only once a pattern.
    """
    others = [c for c in texts.columns if c != "text"]
    found = texts.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(kind) for kind, p in PATTERNS.items()))
    before = lambda kind: F.transform(F.split("text", PATTERNS[kind], -1), lambda piece: F.length(piece))
    gaps = {kind: F.when(F.size(kind) > 0, F.slice(before(kind), 1, F.size(kind))).otherwise(F.array().cast("array<int>")) for kind in KINDS}
    sizes = {kind: F.zip_with(gap, kind, lambda gap, match: gap + F.length(match)) for kind, gap in gaps.items()}
    found = found.select(*others, *KINDS, *(size.alias(f"{kind}_sizes") for kind, size in sizes.items()))
    pair = lambda kind: F.struct(F.col(kind).alias("matches"), running_totals(F.col(f"{kind}_sizes")).alias("ends"))
    return found.select(*others, *(pair(kind).alias(kind) for kind in KINDS))


def spans(kind: str) -> Column:
    """A column of ``with_matches`` as an array of start, kind's number, end and match."""
    number = F.lit(KINDS.index(kind)).alias("kind")
    span = lambda match, end: F.struct((end - F.length(match)).alias("start"), number, end.alias("end"), match.alias("match"))
    return F.zip_with(F.col(kind)["matches"], F.col(kind)["ends"], span)


def character_counts(samples: DataFrame) -> DataFrame:
    """How often each character follows another, apart for random and other strings.

    ``samples`` has ``token, random``; the start of a token counts as the character 0.
    """
    codes = F.transform(F.sequence(F.lit(1), F.length("token")), lambda i: F.ascii(F.substring("token", i, F.lit(1))))
    pairs = F.zip_with(F.concat(F.array(F.lit(0)), F.slice(codes, 1, F.size(codes) - 1)), codes, lambda a, b: a * CODES + b)
    return samples.filter(F.length("token") > 0).select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count()


def likelihoods(counts: np.ndarray) -> np.ndarray:
    """Chance of each character behind each other one; where few pairs were seen, the character's own share decides."""
    shares = (counts.sum(0) + 1) / (counts.sum() + SIGNS)
    return (counts + SIGNS * shares) / (counts.sum(1, keepdims=True) + SIGNS)


def train(samples: DataFrame) -> list[float]:
    """Logarithm of how much likelier each pair of characters is in random strings, from labelled ``token, random``.

    Tokens may hold ASCII characters only.
    """
    counts = np.zeros((2, CODES * CODES))
    for r in character_counts(samples).collect():  # at most two rows for each pair of characters
        counts[int(r.random), r.pair] = r["count"]
    ordinary, random = (likelihoods(c.reshape(CODES, CODES)) for c in counts)
    return np.log(random / ordinary).round(3).ravel().tolist()


def labelled_samples(docs: DataFrame, sample_docs: int = 1000) -> DataFrame:
    """Labelled tokens to train on: words of about ``sample_docs`` texts, and as many random strings.

    The texts are those with the smallest hashes. Words that a pattern for credentials
    matches are left out. The random strings are digests, written in three alphabets.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20)).filter("text is not null")
    secret = reduce(lambda text, pattern: F.regexp_replace(text, pattern, " "), (ASSIGN, ACCESS, HEX), F.col("text"))
    words = chosen.select(F.explode(F.regexp_extract_all(secret, F.lit(WORD), F.lit(0))).alias("token"), F.lit(False).alias("random"))
    digest = F.sha2(F.concat_ws(":", "id", F.lit("sample")), 256)
    encoded = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    made = chosen.sparkSession.range(20 * sample_docs).select(F.explode(F.array(digest, encoded, encoded, F.upper(F.substring(encoded, 1, 20)))).alias("token"))
    return words.unionByName(made.withColumn("random", F.lit(True)))


def likelihood_ratio(token: Column, model: list[float]) -> Column:
    """Sum of the model's values over all pairs of neighbouring characters of ``token``."""
    values = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")  # folded into a constant

    def add(state: Column, i: Column) -> Column:
        code = F.ascii(F.substring(token, i, F.lit(1)))
        return F.struct((state["sum"] + F.element_at(values, state["last"] * CODES + code + 1)).alias("sum"), code.alias("last"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(token)), start, add, lambda state: state["sum"])


def find_secrets(docs: DataFrame, model: list[float], least_ratio: float = 15.0) -> DataFrame:
    """Spans of likely credentials in every whole text.

    Returns ``doc_id, spans``, one row for each input row. A span has ``start`` and ``end``
    in characters, the end exclusive, the ``match`` and its ``kind``: ``assign`` (a value of
    8 characters or more given to a name such as password), ``access`` (an access key),
    ``hex`` (32 or more hexadecimal digits) or ``random`` (a token of 20 or more characters
    whose log-likelihood ratio reaches ``least_ratio``). Spans come by start and then kind,
    and may overlap those of another kind. Null and empty texts have none. Other columns
    are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    value = lambda span: F.length(F.regexp_extract(span["match"], ASSIGN, 1)) >= 8
    likely = lambda span: likelihood_ratio(span["match"], model) >= least_ratio
    found = F.concat(F.filter(spans("assign"), value), spans("access"), spans("hex"), F.filter(spans("random"), likely))
    return with_matches(texts).select("doc_id", F.array_sort(found).alias("spans"))


def span_list(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    part = lambda span: F.concat_ws(":", F.element_at(names, span["kind"] + 1), span["start"], span["end"])
    return F.array_join(F.transform(found, part), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pattern matches in every document, their checksum, and all spans found."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, train(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == KINDS.index(kind))).cast("long")
    patterns = F.filter("spans", lambda span: span["kind"] < KINDS.index("random"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(span_list(patterns), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )

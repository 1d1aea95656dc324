"""One function per corpus job: reads tables in a folder, returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm import exact_dedup, jaccard_join, language, mixing, pieces, quality, secret_scan, sharding, simhash, token_counts, url_filter
from reviewflow.session import new_run_folder
from reviewflow.sources.tables import read_input

SHARDS = 24
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# A host is listed if one of its names, cut at dots and hyphens, is one of these.
BLOCKED_NAMES = (
    *("ads", "adserver", "adverts", "popads"),
    *("adult", "escorts", "porn", "xxx"),
    *("bet", "bets", "betting", "bingo", "casino", "casinos", "gambling", "jackpot", "poker", "roulette"),
    *("cialis", "pills", "viagra"),
    *("malware", "phishing", "scam", "spam", "warez"),
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "documents")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, fingerprints up to 2 bits apart."""
    groups = simhash.near_duplicate_groups(documents(spark, folder), shingle_words=3, distance=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts per pattern and a digest of the patterns' spans."""
    docs = documents(spark, folder)
    ratio = secret_scan.train_ratio(secret_scan.labelled_strings(docs))
    found = secret_scan.scan_secrets(docs, ratio)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.KINDS
    ]
    by_pattern = span_text(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *counts, F.sha2(by_pattern, 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def unwanted_host(host: Column) -> Column:
    """Whether a host has the name of an unwanted kind of site: advertising, adult, gambling, pills, fraud."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, BLOCKED_NAMES)))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's url, by rule or else by the list of unwanted hosts."""
    urls = read_input(spark, folder, "pages").select("page_id", "url")
    hosts = urls.select(url_filter.url_host(F.col("url")).alias("key")).distinct()
    listed = hosts.where(unwanted_host(F.col("key")))
    return url_filter.judge_urls(urls, listed, URL_RULES).drop("url")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to the same text."""
    model = pieces.load_pieces(pieces.default_model_file())
    encoded = pieces.decode_pieces(pieces.encode_texts(documents(spark, folder).select("doc_id", "text"), model), model)
    same = F.col("decoded") == F.coalesce("doc.text", F.lit(""))
    return encoded.select("doc.doc_id", F.size("pieces").alias("n_pieces"), "pieces", same.alias("decodes"))


def held_out() -> Column:
    """Every fourth document by id is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out()))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as 24 shards by key, and where each would be with one shard more."""
    placed = sharding.write_shards(documents(spark, folder), [1.0] * SHARDS, new_run_folder(spark, "shards"))
    text = F.coalesce("doc.text", F.lit(""))
    return placed.select(
        "doc.doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"),
        sharding.shard_of(F.col("doc.doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines, which keep their line ends."""
    docs = documents(spark, folder).select("doc_id", F.split("text", r"(?<=\n)").alias("parts"))
    return token_counts.count_tokens(docs, token_counts.default_rank_file(), rule="first")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    copies = mixing.mix_copies(documents(spark, folder))
    return copies.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the quality verdict of every document."""
    return quality.judge_quality(documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.copy_groups(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles."""
    return jaccard_join.similar_groups(documents(spark, folder), shingle_words=4, percent=85)

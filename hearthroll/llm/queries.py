"""Queries that run each corpus operator on its full table with production settings, as functions of (spark, data_dir).

The queries return digests that are easy to compare between runs. The underlying operators return the full texts, spans
and models.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.functions.sql import with_columns, literal
from hearthroll.llm.class_model import fit_class_model, score_documents
from hearthroll.llm.decontamination import contamination
from hearthroll.llm.license_rules import Priority, Rule, default_rules
from hearthroll.llm.licenses import scan_licenses
from hearthroll.llm.mixing import count_copies, plan_mix
from hearthroll.llm.neighbours import build_index, search
from hearthroll.llm.paragraph_dedup import remove_repeated_paragraphs
from hearthroll.llm.pieces import PieceModel, round_trip
from hearthroll.llm.simhash import simhash_groups
from hearthroll.llm.suffix_dedup import remove_repeated_bytes
from hearthroll.llm.token_counts import count_tokens
from hearthroll.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from hearthroll.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from hearthroll.scale.scratch import materialize

MIX_PARAMS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
MIN_REPEAT_BYTES = 50
BENCHMARK_WINDOW = 10
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WHITENING_PARAMS = {
    "components": 8,
    "grid": QuantizationGrid(scale=1024, offset=100_000),
}
TOXICITY_THRESHOLD = 0.3
# Notices that the license report always counts, even when they are part of another rule's match.
BASE_LICENSE_RULES = [
    Rule("mit", Priority.NAME, "under the <mit> license"),
    Rule("apache-2", Priority.NAME, "<apache> license version 2"),
    Rule("cc-by-nc", Priority.NAME, "<cc> by nc"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_holdout_fold(fold: int, n_folds: int) -> str:
    """Return a SQL predicate for whether ``doc_id`` hashes to the given holdout fold. Null ids match no fold."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> {fold})"


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, holding out a quarter of them."""
    labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {in_holdout_fold(2, 4)}"
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return count_copies(docs, plan_mix(docs, **MIX_PARAMS)).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document duplicate an earlier one, and a digest of the remaining content."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap a benchmark passage, and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination(docs, benchmark, BENCHMARK_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), TOKENIZER_FILE, CONTEXT_TOKENS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "fit_chars",
    )


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen paragraphs and passages, and the number of bytes removed."""
    return remove_repeated_paragraphs(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "kept_text AS text",
        "n_removed",
        "coalesce(findings, array()) AS removed_spans",
        "n_removed > 0 AS has_duplicates",
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a class-based trigram model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_class_model(docs.filter(f"NOT {in_holdout_fold(1, 5)}"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{in_holdout_fold(1, 5)} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{in_holdout_fold(2, 4)} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "n_clauses",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the word positions of the three most common notices."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"),
        [*BASE_LICENSE_RULES, *default_rules()],
    )
    return with_columns(
        scanned,
        base=f"filter(detections, found -> found.rule < {len(BASE_LICENSE_RULES)})",
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    model = PieceModel.load(SENTENCEPIECE_MODEL_FILE)
    return round_trip(docs, model, add_bos=True, add_eos=True).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top eight whitened components, with their explained variance and whitening error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, **WHITENING_PARAMS)
    whitened = materialize(whiten(embeddings, model), "whitened")
    coordinates = whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (axis, whitened)"
    )
    return coordinates.selectExpr(
        "vec_id",
        "axis + 1 AS component",
        f"{model.n}L AS n",
        "try_cast(deviation AS bigint) AS deviation",
        "whitened",
        f"CAST({literal(model.explained.tolist())} AS array<double>)[axis] AS explained",
        f"{literal(identity_error(whitened))} AS identity_error",
        "deviation AS wide_deviation",
    )

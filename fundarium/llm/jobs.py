"""Jobs that run the corpus operators on a folder of tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.llm.chat import (
    format_in_parts,
    merge_parts,
    extract_loss_text,
    parse_turns,
)
from fundarium.llm.decontamination import find_contamination
from fundarium.llm.infilling import fill_in_middle, restore_text
from fundarium.llm.jaccard_join import jaccard_join
from fundarium.llm.language import fit_languages, identify_languages
from fundarium.llm.manifest import (
    DOCUMENT_FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from fundarium.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from fundarium.llm.neighbours import nearest_neighbours
from fundarium.llm.packing import pack_documents
from fundarium.llm.pii import find_pii
from fundarium.llm.shingles import JaccardConfig
from fundarium.llm.token_counts import count_tokens
from fundarium.llm.tokenizing import tokenizer_path
from fundarium.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fundarium.llm.url_filter import (
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from fundarium.operators.partitioning import repartition_scan

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"

# Per-site crawl policy as (verdict, host, path).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Applied when no site rule matches: gambling, adult content, drug and link spam, advertising, and pages behind a login.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^cheap^*pills^",
    "^spam^",
    "||ads^",
    "^adserver^",
    "/wp-login.php",
    "/login?*redirect",
)
# PII kinds that are counted and hashed for comparison between runs.
AUDITED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_scan(read_table(spark, folder, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, 3)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        _read_documents(spark, folder), tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "placed_by",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in spans of four or more words."""
    contamination = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.withColumn(
        "n_tiles", F.coalesce(F.array_size("tiles"), F.lit(0))
    ).drop("tiles")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a 32,000-token vocabulary."""
    return count_tokens(
        _read_documents(spark, folder),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )


def train_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train on the folder's labels, holding out one third for evaluation."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return fit_toxicity(documents, labels.filter(~_is_toxicity_holdout()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` from training."""
    scored = score_toxicity(
        _read_documents(spark, folder),
        train_toxicity_model(read_table(spark, folder, "documents"), folder),
    )
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse each back from only its text and loss mask, and hash the result.

    Digests that match the source prove that no turn was lost or changed, and that the loss mask
    covers exactly the assistant's text.
    """
    text = F.col("text")
    parsed_struct = F.struct(
        parse_turns(text).alias("turns"),
        extract_loss_text(text, F.col("loss_spans")).alias("learned"),
    )
    parsed = merge_parts(format_in_parts(turns)).select(
        "conv_id", "text", F.inline(F.array(parsed_struct))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"),
    )


def compile_crawl_rules(spark: SparkSession) -> DataFrame:
    """Compile the site rules and blocked patterns into a single rules table."""
    sites = F.array(*(F.struct(*map(F.lit, rule)) for rule in SITE_RULES))
    sites = spark.tvf.inline(sites).toDF("verdict", "host", "path")
    patterns = (
        spark.tvf.explode(F.lit(list(BLOCKED_PATTERNS)))
        .toDF("pattern")
        .withColumn("verdict", F.lit("block"))
    )
    return compile_site_rules(sites).union(compile_pattern_rules(patterns))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule."""
    return classify_urls(read_table(spark, folder, "pages"), compile_crawl_rules(spark))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the audited kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in AUDITED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*AUDITED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        _read_documents(spark, folder),
        NearDuplicateConfig(shingle_words=3, similarity=0.85),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag rejected predictions. Training excludes the ``held_out`` quarter."""
    is_held_out = _in_fold(2, 4)
    model = fit_languages(read_table(spark, folder, "documents").filter(~is_held_out))
    return identify_languages(_read_documents(spark, folder), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        (F.col("language") != F.col("nearest")).alias("rejected"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of every embedding whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings.filter(F.col("vec_id") % 50 == 0), embeddings)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with the exact Jaccard join, using three-word shingles and a similarity threshold of 0.9."""
    return jaccard_join(
        _read_documents(spark, folder), JaccardConfig(shingle_words=3, similarity=0.9)
    )


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the transformed and restored texts."""
    text = F.col("text")
    digests = {
        "output_sha256": F.sha2(text, 256),
        "restored_sha256": F.sha2(restore_text(text, F.col("form")), 256),
    }
    return (
        fill_in_middle(_read_documents(spark, folder)).withColumns(digests).drop("text")
    )


def audit_received_texts(documents: DataFrame) -> DataFrame:
    """Build the manifest of ``documents`` and verify each row's ``received_text`` against it.

    ``folded_root`` is the Merkle root computed from the received version and the original's proof.
    A row is ``verified`` if that equals the manifest root.
    """
    received_leaf = leaf_digest(
        [name.replace("text", "received_text") for name in DOCUMENT_FIELDS]
    )
    proofs = build_manifest(documents, carry={"received": received_leaf}).proofs
    proof = F.col("proof")
    audited = proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(proof).alias("proof_sha256"),
        compute_root_from_proof(F.col("received"), proof).alias("folded_root"),
    )
    return audited.withColumn("verified", F.col("folded_root") == F.col("root"))

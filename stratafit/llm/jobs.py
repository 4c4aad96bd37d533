"""Corpus job entry points. Each job applies one operator to a full table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.llm.contamination import Decontaminator
from stratafit.llm.exact_duplicates import ExtendibleHashIndex, collapse_white_space
from stratafit.llm.filter_audit import audit_filter_orders
from stratafit.llm.inputs import (
    load_codec,
    read_corpus_table,
    read_documents,
    get_surrogate_key,
)
from stratafit.llm.language_model import LanguageModel
from stratafit.llm.languages import LanguageMixture
from stratafit.llm.license_texts import common_license_templates, read_license_folder
from stratafit.llm.licenses import LicenseScanner
from stratafit.llm.metric_tree import MetricTreeIndex
from stratafit.llm.minhash import ShingleSimilarity
from stratafit.llm.near_duplicates import NearDuplicateDetector
from stratafit.llm.quality import (
    BradleyTerryModel,
    find_best_quantile,
    preferences_from_labels,
    calibrate_score,
)
from stratafit.llm.surrogates import replace_entities
from stratafit.llm.text_filters import TextFilters
from stratafit.llm.url_labels import load_seed_url_labels
from stratafit.llm.urls import ALLOW, BLOCK, UrlFilter, UrlRule
from stratafit.llm.whitening import WhiteningModel, identity_error
from stratafit.operators.joins import lookup_join
from stratafit.sources.tables import fingerprint_tables
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder

SITE_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
WHITENING_OFFSET = 100_000

_IS_FINITE = "forall(embedding, x -> abs(x) < double('inf'))"


def judge_urls(spark: SparkSession, data_dir: str, labels_path: str = "") -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to a classifier.

    The classifier is trained on the Parquet table (`url`, `blocked`) at `labels_path`, or on the seed labels by default.
    """
    labels = (
        spark.read.parquet(labels_path) if labels_path else load_seed_url_labels(spark)
    )
    classified = UrlFilter.fit(labels).judge(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity, and flag the one to keep in each group."""
    return NearDuplicateDetector(ShingleSimilarity(threshold)).components(
        read_documents(spark, data_dir)
    )


def audit_tokenization(
    spark: SparkSession, data_dir: str, ranks_file: str = ""
) -> DataFrame:
    """Encode and decode each text, and report its token count and hashes of the token ids and decoded text."""
    codec = load_codec(ranks_file)
    return codec.decode(codec.encode(read_documents(spark, data_dir))).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_spacing: int = 100
) -> DataFrame:
    """Run an exact top-k inner product search for each embedding whose id is a multiple of `query_spacing`.

    Components are first quantized to floor(1024 * x), so scores are integers and ties are exact.
    """
    # `floor` returns a long, so skip it for large doubles, which are already integral once scaled and could overflow.
    fixed_point_expr = "transform(embedding, x -> if(abs(x) < 1e15, floor(1024 * double(x)), 1024 * double(x))) AS embedding"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", fixed_point_expr
    )
    queries = vectors.filter(F.col("vec_id") % query_spacing == 0)
    return MetricTreeIndex.build(vectors, whole_numbers=True).search(queries, k)


def rate_quality(
    spark: SparkSession, data_dir: str, passing_score: float = 0.3
) -> DataFrame:
    """Score each text's quality with a model trained on the labels of four fifths of the documents.

    Scores are calibrated so that the corpus quantile that best fits those labels maps to `passing_score`.
    """
    held_out = _in_fold(5, 0)
    docs = read_documents(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = BradleyTerryModel.fit(
        docs, preferences_from_labels(train_labels, "quality")
    )
    scored = materialize(model.transform(docs).select("doc_id", "strength"))
    _, threshold = find_best_quantile(scored, train_labels, "quality")
    calibrated = scored.select(
        "doc_id",
        held_out.alias("held_out"),
        calibrate_score(threshold, passing_score).alias("score"),
    )
    return calibrated.withColumn(
        "predicted", (F.col("score") >= passing_score).cast("int")
    )


def scan_licenses(
    spark: SparkSession,
    data_dir: str,
    min_containment: float = 0.8,
    templates_dir: str = "",
) -> DataFrame:
    """List the licenses each document declares or quotes, using the common templates plus any in `templates_dir`."""
    templates = common_license_templates(spark)
    if templates_dir:
        templates = templates.union(read_license_folder(spark, templates_dir))
    return LicenseScanner(min_containment).scan(
        read_documents(spark, data_dir), templates
    )


def find_contamination(
    spark: SparkSession, data_dir: str, max_edit_share: float = 0.2
) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or lightly edited."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged = Decontaminator(max_edit_share).flag(docs, benchmark)
    return flagged.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "matches.item_id AS item_ids",
        "matches.edits AS edits",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text's language mixture with a model trained on three quarters of the documents."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(4, 2))
    predictions = LanguageMixture.fit(docs.filter("NOT held_out")).transform(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "mixture")


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under a language model trained on six sevenths of the documents."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(7, 2))
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = model.score(docs, keep=["doc_id", "held_out"])
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in each text with consistent, realistic surrogate values."""
    pseudonymized = replace_entities(
        read_documents(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(replaced) AS n_replaced", "replaced"
    )


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that five text filters remove in each of their 120 orderings, by language and label."""
    filter_results = TextFilters().judge(read_documents(spark, data_dir), keep=["lang"])
    labels_by_doc = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels_by_doc.agg(
        F.expr("bool_or(quality = 1) AS is_good"),
        F.expr("bool_or(toxic = 1) AS is_toxic"),
    )
    failure_conditions = {
        code: F.col("fails")[code]
        for code in filter_results.schema["fails"].dataType.names
    }
    loss_conditions = {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")}
    return audit_filter_orders(
        lookup_join(filter_results, labels, "doc_id"),
        failure_conditions,
        F.col("lang"),
        loss_conditions,
    )


def group_exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and flag the one to keep in each group.

    The index is persisted in `output_dir` and updated incrementally by later runs. Rerunning on
    unchanged files adds nothing, so put new documents in a separate data folder.
    """
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(collapse_white_space("text"), 256)
    )
    delivery = (
        f"{data_dir} {fingerprint_tables(spark, data_dir, 'documents')}"
        if output_dir
        else None
    )
    grouped = ExtendibleHashIndex(OutputFolder(spark, output_dir)).insert(
        docs, ["text_sha256"], delivery=delivery
    )
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whiten_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 8
) -> DataFrame:
    """Return each finite embedding's whitened leading components, one per row, along with the whitening error.

    Values are first quantized to floor(1024 * x), offset by 100,000 and clamped to the range of a long.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    fixed_point_expr = f"least(floor(1024 * double(x)), {2**63 - 1 - WHITENING_OFFSET}) + {WHITENING_OFFSET}"
    vectors = embeddings.filter(_IS_FINITE).selectExpr(
        "vec_id", f"transform(embedding, x -> {fixed_point_expr}) embedding"
    )
    model = WhiteningModel.fit(vectors, n_components)
    whitened = materialize(model.transform(vectors).drop("embedding"))
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        *(
            "vec_id",
            F.expr("place + 1 AS component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
        ),
        F.lit(model.explained).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold

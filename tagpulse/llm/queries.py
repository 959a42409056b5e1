"""Each corpus operator applied to a whole table of a data folder, with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from tagpulse.llm.count_models import score_documents
from tagpulse.llm.decontamination import find_benchmark_overlap
from tagpulse.llm.jaccard_join import JaccardJoin
from tagpulse.llm.language_id import LanguageIdentifier
from tagpulse.llm.mixing import Mixture, allocate, cyclic_weights, word_count
from tagpulse.llm.ppm import PpmModel
from tagpulse.llm.sharding import assign_shards
from tagpulse.llm.substring_dedup import remove_repeated_passages
from tagpulse.llm.token_counts import Tokenizer, count_tokens
from tagpulse.llm.unigram import UnigramModel
from tagpulse.llm.url_filter import UrlRule, classify_pages
from tagpulse.llm.vector_search import is_finite_vector, top_inner_products
from tagpulse.scratch import materialize, new_scratch_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 40
MIXTURE = Mixture(cyclic_weights([5, 2, 1]), volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out(folds: int) -> Column:
    """True for one of so many folds of the documents, by a checksum of the id; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, and by the URLs that it redirects or canonically links to."""
    return classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte model and a word baseline that are learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    unseen = held_out(7)
    words = UnigramModel.fit(docs.filter(~unseen))
    bytewise = PpmModel.fit(docs.filter(~unseen))
    return score_documents(docs, words, bytewise).select(
        "doc_id",
        unseen.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(words.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        expr("-score * log2(10) / (n_bytes + 1) AS bits_per_byte"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip every run of thirteen words that an earlier document has too, and digest what each document keeps."""
    stripped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13, keep_spacing=False
    )
    return stripped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that lie in ten consecutive words of a benchmark item, and digest those items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_overlap(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language with a model that is learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    unseen = held_out(4)
    predicted = LanguageIdentifier.fit(docs.filter(~unseen)).predict(
        docs.select("doc_id", "text")
    )
    return predicted.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that a Jaccard similarity of 0.85 or more on four-word shingles connects."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, starting from an empty cache, and flag those too long for the context."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, Tokenizer.load(TOKENIZER_FILE), new_scratch_path(spark, "token-counts")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts, with each one's stored size and checksum."""
    manifest = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(materialize(manifest), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the twenty others with the highest inner product after quantising to 1/64."""
    finite = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    vectors = finite.selectExpr(
        "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS embedding"
    )
    nearest = top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
    return nearest.withColumn("score", col("score").try_cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of the sources takes."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    taken = allocate(materialize(sizes), MIXTURE, col("size"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output, a DataFrame with ``doc_id``, ``text`` and ``source``.
All but the last preserve their input columns, regardless of name. Null or empty text passes the
filters, long text is never truncated, and empty input produces empty output. Rows with a null ID
cannot be identified, so the near-deduplication stage drops them, along with duplicate IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)

from lendloom.llm.decontamination import find_leaks
from lendloom.llm.jobs import TOXICITY_THRESHOLD
from lendloom.llm.near_dedup import cluster_near_duplicates
from lendloom.llm.packing import pack_documents, with_piece_texts
from lendloom.llm.substring_dedup import remove_duplicate_spans
from lendloom.llm.tables import join_narrow_table, settle
from lendloom.llm.toxicity import ToxicityModel
from lendloom.sources.files import read_parquet, write_parquet
from lendloom.sources.paths import is_complete
from lendloom.sources.tables import read_table, table_path

PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Each row is scored on its own text. Blank text is always kept, regardless of the model's bias.
    """
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    has_words = coalesce(docs["text"].rlike(r"\S"), lit(False))
    return docs.filter((model.score(docs["text"]) < TOXICITY_THRESHOLD) | ~has_words)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (five-word shingles, 0.8 similarity).

    If several rows share that ID, keep the longest text, breaking ties by byte order. Only rows
    with duplicate IDs are shuffled, provided the set of dropped IDs is small.
    """
    dropped_ids = cluster_near_duplicates(docs).filter("NOT kept").select("doc_id")
    rows = join_narrow_table(
        _to_row_structs(docs).filter("doc_id IS NOT NULL"),
        dropped_ids,
        ["doc_id"],
        "left_anti",
    )
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return rows.select("row.*")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        octet_length("row.text").desc(), "row.text"
    )
    duplicate_rows = join_narrow_table(rows, duplicate_ids, ["doc_id"], "left_semi")
    deduplicated_rows = duplicate_rows.withColumn(
        "place", row_number().over(dedup_window)
    ).filter("place = 1")
    unique_rows = join_narrow_table(rows, duplicate_ids, ["doc_id"], "left_anti")
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ words that also occur under a smaller ID, and update ``n_chars``.

    Spans are removed row by row. A document is dropped only if all of its words are removed.
    """
    row_without_text = struct(docs["*"]).withField("text", lit("")).alias("row")
    deduplicated = remove_duplicate_spans(
        docs.select("doc_id", "text", row_without_text), PASSAGE_WORDS
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_modified = col("n_removed") > 0
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    retained = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return retained.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for IDs whose text contains an exact or edited ``benchmark`` item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids = leaks.select("doc_id").distinct()
    return join_narrow_table(
        _to_row_structs(docs), contaminated_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its text and position in a 1,024-word sequence.

    Null or blank text yields one empty chunk that is not assigned to a sequence. Equal-length
    chunks are placed in ascending ID order, and duplicate rows are packed once.
    """
    return with_piece_texts(pack_documents(docs), docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet.

    If ``work_dir`` is set, outputs persist there under their stage names, and a rerun resumes after
    the last completed stage. Use a separate ``work_dir`` for each input. Otherwise, outputs are
    kept in the shared directory until the application exits.
    """
    stage_dirs = [
        f"{work_dir}/{number}_{name}" for number, (name, _) in enumerate(STAGES, 1)
    ]
    completed = [
        n
        for n, stage_dir in enumerate(stage_dirs, 1)
        if work_dir and is_complete(spark, stage_dir)
    ]
    last_completed = max(completed, default=0)
    docs = read_parquet(
        spark,
        (
            stage_dirs[last_completed - 1]
            if last_completed
            else table_path(sf_dir, "documents")
        ),
    )
    for stage_dir, (_, apply_stage) in zip(
        stage_dirs[last_completed:], STAGES[last_completed:]
    ):
        docs = apply_stage(spark, docs, sf_dir)
        docs = write_parquet(docs, stage_dir) if work_dir else settle(docs)
    return docs


def _to_row_structs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and each row as a struct, avoiding name collisions with helper columns."""
    row = struct(docs["*"]).alias("row")
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), row)

"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order.  A stage takes the documents that the one
before it has kept and returns documents with the same columns; the last one
returns the packed pieces.  ``run`` chains them over a folder of tables,
writing every stage's result before the next one starts, so that a lost
executor costs at most the current stage.

Document ids may be missing or repeated: a stage decides on each row by its
place in the files, and joins its decisions, not the texts, where it can.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm import mixing, near_duplicates, packing, personal_data, quality
from reelcount.llm.queries import tokenizer_file
from reelcount.llm.tables import rows_of, sent_if_few, stored

ROW = "_row"
BATCH_BYTES = 8 << 20


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number each, which is the same whenever it is read.

    Rows read from files are numbered by file and place in it.  Others are
    written with a number first.  From here on the session hands texts to Python
    in batches bounded by size, not only by rows: some documents are very long.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    names = sorted(r[0] for r in placed.select("_file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), "_number long, _file string")
    return placed.join(F.broadcast(files), "_file").select(
        *docs.columns, (F.shiftleft("_number", 40) + F.col("_at")).alias(ROW))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rows = numbered(docs)
    good = stored(quality.quality_verdicts(rows, ROW).where("kept").select(ROW), "good")
    return rows_of(rows, good, ROW).drop(ROW)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    rows = numbered(docs)
    kept = stored(near_duplicates.near_duplicates(rows, ROW).where("kept").select(ROW), "kept")
    return rows_of(rows, kept, ROW).drop(ROW)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, as in ``<EMAIL>``."""
    rows = numbered(docs)
    spans = stored(personal_data.personal_spans(rows, ROW)
                   .select(ROW, F.concat("base", "added").alias("_spans"))
                   .where(F.size("_spans") > 0), "personal")
    text = F.when(F.col("_spans").isNotNull(), personal_data.masked(F.col("text"), F.col("_spans"))
                  ).otherwise(F.col("text"))
    out = rows.join(sent_if_few(spans), ROW, "left").withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document taken twice gives two rows.  Where a source's share ends within
    a document, that copy has only its first words.
    """
    rows = numbered(docs)
    mix = stored(mixing.mixed(rows, ROW).where("taken > 0").select(
        ROW, F.col("size").alias("_size"), F.col("taken").alias("_taken")), "mix")
    copies = rows.join(sent_if_few(mix), ROW).select("*", F.explode(F.sequence(
        F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1)).alias("_copy"))
    words = F.least(F.col("_taken") - F.col("_copy") * F.col("_size"), F.col("_size"))
    space = r"\x20\x09-\x0D"
    start = F.concat(F.lit(rf"^(?:[{space}]*+[^{space}]++){{"), words.cast("string"), F.lit("}+"))
    text = F.when(words < F.col("_size"), F.regexp_substr("text", start)).otherwise(F.col("text"))
    out = copies.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.packed(docs, tokenizer_file())


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_copy),
          ("personal data", mask_personal_data), ("source mix", mix_sources), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

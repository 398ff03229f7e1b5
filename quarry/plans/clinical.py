"""Clinical reading of the variant annotations: which known pathogenic variant lies closest, how well each
rank score tells pathogenic from benign variants, and what the annotation says about each transcript."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import digit_sum, number_or_null, whole_number_or_null
from quarry.functions.text import col_ref, is_ascii_digits
from quarry.operators.estimates import with_estimates
from quarry.operators.ordering import running_total
from quarry.plans.variants import LOCUS, clinical_label, rankscore_columns
from quarry.session import job_root
from quarry.sources.tables import read_heavy_table

#: Positions searched together for the nearest neighbour; beyond them, blocks are compared by their edges.
BLOCK = 1 << 16

#: What the annotation lists for each transcript of a line, besides every predictor's score and prediction.
TRANSCRIPT_FIELDS = ["ensembl_transcriptid", "ensembl_proteinid", "ensembl_geneid", "genename", "uniprot_acc", "uniprot_entry", "aapos", "codonpos"]


def nearest_known(points: DataFrame) -> DataFrame:
    """For distinct (chr, pos, known), the closest position of a ``known`` point on the same chromosome, as
    (chr, pos, nearest_pos); of two equally close ones the smaller, null if there is none.

    A chromosome is cut into blocks of positions. Each block is searched on its own, and what lies beyond its
    edges comes from a table with one row per block, so no task holds a whole chromosome.
    """
    known = F.when(F.col("known"), F.col("pos"))
    points = points.withColumn("block", F.floor(F.col("pos") / F.lit(BLOCK)))
    blocks = points.groupBy("chr", "block").agg(F.min(known).alias("first"), F.max(known).alias("last"))
    up, down = (Window.partitionBy("chr").orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("block"), F.desc("block")))
    edges = blocks.select("chr", "block", F.max("last").over(up).alias("before"), F.min("first").over(down).alias("after"))
    up, down = (
        Window.partitionBy("chr", "block").orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.asc("pos"), F.desc("pos"))
    )
    near = points.withColumn("below", F.max(known).over(up)).withColumn("above", F.min(known).over(down)).join(edges, ["chr", "block"])
    below, above = F.coalesce("below", "before"), F.coalesce("above", "after")
    nearest = F.when(above - F.col("pos") < F.col("pos") - below, above).otherwise(F.coalesce(below, above))
    return near.select("chr", "pos", nearest.alias("nearest_pos"))


def nearest_pathogenic_variant(df: DataFrame) -> DataFrame:
    """Every line without a clear clinical label, with the closest pathogenic position on its chromosome and the distance.

    Distinct positions are searched and joined back to the lines, so repeated lines cost no search. Lines
    whose position is no number, or whose chromosome has no pathogenic variant, have nulls.
    """
    lines = df.select(*[col_ref(c) for c in LOCUS], whole_number_or_null(col_ref("pos_1_based")).alias("pos"), clinical_label().alias("label"))
    placed = lines.where(F.col("pos").isNotNull() & F.coalesce(F.col("label") == 1, F.lit(True)))
    points = placed.groupBy("chr", "pos").agg(F.max(F.col("label").isNotNull()).alias("known"))
    return (
        lines.where(F.col("label").isNull())
        .join(nearest_known(points), ["chr", "pos"], "left")
        .select(*LOCUS, "nearest_pos", F.abs(F.col("nearest_pos") - F.col("pos")).alias("distance"))
    )


def predictor_accuracy(df: DataFrame) -> DataFrame:
    """For each rank score: labelled lines with a number, and the area under its ROC curve (auc).

    The area is the share of (pathogenic, benign) pairs that the score puts in the right order, ties counting
    half. Lines are first counted per different value; running totals over the sorted values then give how many
    benign lines lie below each, exactly and without a pair being formed.
    """
    names = rankscore_columns(df)
    scores = F.array(*[F.struct(F.lit(c).alias("column_name"), number_or_null(col_ref(c)).alias("value")) for c in names])
    cells = df.select(clinical_label().alias("label"), scores.alias("scores")).where(F.col("label").isNotNull())
    cells = cells.select("label", F.inline("scores")).where(F.abs("value") < float("inf"))
    values = cells.groupBy("column_name", "value").agg(F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good"))
    placed = running_total(values, ["column_name"], ["value"], "good", out="up_to")
    wide = [F.col(c).cast("decimal(19,0)") for c in ("bad", "up_to", "good")]
    totals = placed.groupBy("column_name").agg(
        F.sum("bad").alias("pathogenic"), F.sum("good").alias("benign"), F.sum(wide[0] * (2 * wide[1] - wide[2])).alias("twice")
    )
    pairs = F.col("pathogenic").cast("double") * F.col("benign")
    all_names = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    return all_names.join(totals, "column_name", "left").select(
        "column_name",
        F.coalesce("pathogenic", F.lit(0)).alias("pathogenic"),
        F.coalesce("benign", F.lit(0)).alias("benign"),
        F.when(pairs > 0, F.col("twice").cast("double") / 2 / pairs).alias("auc"),
    )


def per_transcript(pieces: Column, n: Column) -> Column:
    """The pieces of a cell for each of ``n`` transcripts: one each, one for all, or null where neither fits."""
    return F.when(F.size(pieces) == n, pieces).otherwise(F.array_repeat(F.when(F.size(pieces) == 1, F.get(pieces, F.lit(0))), n))


def transcript_annotations(df: DataFrame) -> DataFrame:
    """One row per line and transcript, with the scores and predictions that belong to that transcript.

    Missing values ('.' or empty) are null. Repeated transcripts and lines are kept, and a line without
    transcripts gives one row.
    """
    names = TRANSCRIPT_FIELDS + [c for c in df.columns if c.endswith(("_score", "_pred"))]
    transcripts = F.split(F.coalesce(col_ref("ensembl_transcriptid"), F.lit("")), ";")
    # Cells are split in a step of their own: with everything in one, the generated code gets too long to compile.
    split = df.select(*[col_ref(c) for c in LOCUS], F.size(transcripts).alias("n"), *[F.split(col_ref(c), ";").alias(c) for c in names])
    zipped = F.arrays_zip(*[per_transcript(F.col(c), F.col("n")).alias(c) for c in names])
    rows = split.select(*[col_ref(c) for c in LOCUS], F.posexplode(zipped).alias("transcript_no", "values"))
    values = [F.col("values").getField(c) for c in names]
    return rows.select(*LOCUS, "transcript_no", *[F.when(~v.isin("", "."), v).alias(c) for c, v in zip(names, values, strict=True)])


def fill_missing_rankscores(df: DataFrame) -> DataFrame:
    """All lines with their rank scores as numbers, the missing ones estimated from the line's known ones.

    To measure the estimates, one score of each line with a whole-number position is held out: the one whose number
    among the score columns is the position's digit sum, counted round. ``held_out`` names it, and ``estimate`` is what
    the line's other scores say, where it is known. Known scores keep their value in their own column.
    """
    names = rankscore_columns(df)
    position = col_ref("pos_1_based")
    # Two steps: in one, every text would be read twice.
    numbers = df.withColumns({c: number_or_null(col_ref(c)) for c in names})
    known = numbers.withColumns({c: F.when(F.abs(col_ref(c)) < float("inf"), col_ref(c)) for c in names})
    number = F.when(is_ascii_digits(position), F.pmod(digit_sum(position), F.lit(len(names))))
    filled = with_estimates(known.withColumn("_hidden", number), names, F.col("_hidden"), "_estimates")
    held_out = F.get(F.array(*[F.when(col_ref(c).isNotNull(), F.lit(c)) for c in names]), F.col("_hidden"))
    # greatest and least skip nulls, which must stay here.
    inside = F.transform("_estimates", lambda e: F.when(e.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), e))))
    filled = filled.withColumn("_estimates", inside).withColumn("held_out", held_out)
    filled = filled.withColumn("estimate", F.when(F.col("held_out").isNotNull(), F.get("_estimates", F.col("_hidden"))))
    values = {c: F.coalesce(col_ref(c), F.get("_estimates", F.lit(i))) for i, c in enumerate(names)}
    return filled.withColumns(values).drop("_hidden", "_estimates")


def held_out_scores(filled: DataFrame) -> DataFrame:
    """The scores held out by ``fill_missing_rankscores`` beside their estimates: locus, column_name, actual, estimate."""
    actual = F.coalesce(*[F.when(F.col("held_out") == c, col_ref(c)) for c in rankscore_columns(filled)])
    rows = filled.where("estimate is not null")
    return rows.select(*LOCUS, F.col("held_out").alias("column_name"), actual.alias("actual"), "estimate")


# Jobs over a folder of input tables ------------------------------------------------------------


def nearest_pathogenic_variant_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_pathogenic_variant(read_heavy_table(spark, folder, "variant_annotations"))


def predictor_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    return predictor_accuracy(read_heavy_table(spark, folder, "variant_annotations"))


def transcript_annotations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transcript table and return it as stored."""
    rows = transcript_annotations(read_heavy_table(spark, folder, "variant_annotations"))
    path = job_root(spark, "transcript_annotations", folder) + "/transcripts"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def fill_missing_rankscores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the annotation table with its missing scores estimated, and return the held-out scores from it."""
    filled = fill_missing_rankscores(read_heavy_table(spark, folder, "variant_annotations"))
    path = job_root(spark, "fill_missing_rankscores", folder) + "/filled"
    filled.write.mode("overwrite").parquet(path)
    return held_out_scores(spark.read.schema(filled.schema).parquet(path))

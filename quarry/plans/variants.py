"""Variant annotations: clean, profile and rank a very wide table of per-variant scores.

Input is a table of text cells, one row per annotation line, with '.' for a missing cell and
';' between per-transcript values.  Column families are found by name suffix:
'_rankscore' columns hold one rank score in [0, 1], '_pred' columns one-letter predictions.
All scores are computed as plain column arithmetic, so wide rows stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import number_or_null, whole_number_or_null
from quarry.functions.text import col_ref, first_token, null_sentinel
from quarry.operators import profile
from quarry.operators.correlation import correlations

LOCUS = ["chr", "pos_1_based", "ref", "alt"]
RANKSCORE_SUFFIX = "_rankscore"
PRED_SUFFIX = "_pred"

# Missing markers per identifier column for the "annotated line" filter: most columns use
# '.', rs_dbsnp also 'nan', and the gene and UniProt columns use '.;.;' (a lone '.' passes).
ANNOTATION_SENTINELS = {
    "chr": (".",),
    "pos_1_based": (".",),
    "ref": (".",),
    "alt": (".",),
    "aaref": (".",),
    "aaalt": (".",),
    "genename": (".",),
    "ensembl_transcriptid": (".",),
    "ensembl_proteinid": (".",),
    "rs_dbsnp": (".", "nan"),
    "ensembl_geneid": (".;.;",),
    "uniprot_acc": (".;.;",),
    "uniprot_entry": (".;.;",),
}

# Usual shift between hg18 and hg19 positions.
USUAL_BUILD_SHIFT = -10137

# Clinical labels used to train the pathogenicity model: 1 pathogenic, 0 benign.
CLINICAL_LABELS = {
    "Pathogenic": 1,
    "Likely_pathogenic": 1,
    "Pathogenic/Likely_pathogenic": 1,
    "Benign": 0,
    "Likely_benign": 0,
    "Benign/Likely_benign": 0,
}


def columns_with_suffix(df: DataFrame, suffix: str) -> list[str]:
    return [c for c in df.columns if c.endswith(suffix)]


def rankscore_columns(df: DataFrame) -> list[str]:
    return columns_with_suffix(df, RANKSCORE_SUFFIX)


def pred_columns(df: DataFrame) -> list[str]:
    return columns_with_suffix(df, PRED_SUFFIX)


def is_missing(c: Column) -> Column:
    """A cell is missing when it is NULL or exactly '.'."""
    return c.isNull() | (c == ".")


def avg_rankscore(cols: Sequence[str], missing: str = "zero") -> Column:
    """Mean rank score across ``cols``.

    ``missing='zero'`` counts a missing or unparseable cell as 0 and divides by the number of
    columns; ``missing='skip'`` divides by the number of cells that hold a number instead.
    """
    values = [number_or_null(col_ref(c)) for c in cols]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in values), F.lit(0.0))
    if missing == "zero":
        return total / F.lit(float(len(cols)))
    present = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in values), F.lit(0))
    return F.try_divide(total, present)


def non_missing_count(cols: Sequence[str]) -> Column:
    """Number of cells among ``cols`` that are neither NULL nor '.'."""
    return sum((F.when(is_missing(col_ref(c)), 0).otherwise(1) for c in cols), F.lit(0)).cast("int")


def real_prediction(c: Column) -> Column:
    """A prediction cell holds a value when it is non-NULL and has a character besides '.' and ';'."""
    return c.isNotNull() & c.rlike(r"[^.;]")


def codonpos_pieces(c: Column) -> Column:
    """Distinct codon positions of a cell, without '.' and empty pieces."""
    return F.array_distinct(F.filter(F.split(c, ";"), lambda p: (p != ".") & (p != "")))


def annotated(df: DataFrame) -> Column:
    """All thirteen identifier columns hold a value (exact text comparisons)."""
    cond = F.lit(True)
    for name, sentinels in ANNOTATION_SENTINELS.items():
        c = col_ref(name)
        cond = cond & c.isNotNull() & ~c.isin(*sentinels)
    return cond


# Projections -----------------------------------------------------------------------------


def select_rankscore_columns(df: DataFrame) -> DataFrame:
    return df.select(*[col_ref(c) for c in LOCUS + rankscore_columns(df)])


def with_avg_rankscore(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return df.select(*[col_ref(c) for c in keep], avg_rankscore(rankscore_columns(df)).alias("avg_rankscore"))


def variant_avg_rankscore(df: DataFrame) -> DataFrame:
    return with_avg_rankscore(df, LOCUS + ["codonpos"])


def variant_non_missing_count(df: DataFrame) -> DataFrame:
    return df.select(*[col_ref(c) for c in LOCUS], non_missing_count(rankscore_columns(df)).alias("non_missing_count"))


def merge_hg19_locus(df: DataFrame, order: str = "pos_chr") -> DataFrame:
    """``hg19_chr_pos``: position '_' chromosome (or chromosome first with ``order='chr_pos'``);
    NULL if either is NULL; '.' cells are kept as they are.  The two source columns go."""
    parts = [col_ref("hg19_pos_1_based"), col_ref("hg19_chr")]
    if order == "chr_pos":
        parts.reverse()
    return df.select(*[col_ref(c) for c in LOCUS], F.concat(parts[0], F.lit("_"), parts[1]).alias("hg19_chr_pos"))


def explode_codonpos(df: DataFrame) -> DataFrame:
    """One row per ';'-piece of codonpos, repeats and '.' kept; a NULL cell gives no rows."""
    scored = with_avg_rankscore(df, LOCUS + ["codonpos"])
    return scored.select(*LOCUS, F.explode(F.split("codonpos", ";")).alias("codonpos"), "avg_rankscore")


def filter_annotated_variants(df: DataFrame) -> DataFrame:
    return df.where(annotated(df)).select(*[col_ref(c) for c in LOCUS + ["rs_dbsnp", "genename"]])


def position_offsets(df: DataFrame) -> DataFrame:
    """For annotated lines: hg18 and hg19 positions minus the current one, and their difference."""
    pos = whole_number_or_null(col_ref("pos_1_based"))
    hg18 = whole_number_or_null(col_ref("hg18_pos_1_based"))
    hg19 = whole_number_or_null(col_ref("hg19_pos_1_based"))
    return (
        df.where(annotated(df))
        .select(*[col_ref(c) for c in LOCUS], (hg18 - pos).alias("df_18"), (hg19 - pos).alias("df_19"))
        .withColumn("difference", F.col("df_18") - F.col("df_19"))
    )


def flag_positions_differ(df: DataFrame) -> Column:
    """1 when both build positions are present and differ as text, else 0."""
    hg18, hg19 = col_ref("hg18_pos_1_based"), col_ref("hg19_pos_1_based")
    return F.when(hg18.isNotNull() & hg19.isNotNull() & (hg18 != hg19), 1).otherwise(0)


# Aggregates ------------------------------------------------------------------------------


def sift_score_stats(df: DataFrame) -> DataFrame:
    """Mean, min and max of each line's first SIFT score ('.;0.5' counts as missing)."""
    s = number_or_null(first_token(null_sentinel(col_ref("sift_score"))))
    return df.select(s.alias("s")).agg(
        F.avg("s").alias("mean_sift"), F.min("s").alias("min_sift"), F.max("s").alias("max_sift")
    )


def count_positions_differ(df: DataFrame) -> DataFrame:
    return df.agg(F.sum(flag_positions_differ(df)).cast("bigint").alias("positions_differ")).select(
        F.coalesce("positions_differ", F.lit(0).cast("bigint")).alias("positions_differ")
    )


def count_offset_outliers(df: DataFrame, expected: int = USUAL_BUILD_SHIFT) -> DataFrame:
    d = F.col("difference")
    return position_offsets(df).agg(F.count_if(d.isNotNull() & (d != expected)).alias("offset_outliers"))


def variants_per_chromosome(df: DataFrame) -> DataFrame:
    return df.where(annotated(df)).groupBy(col_ref("chr").alias("chr")).agg(F.count(F.lit(1)).alias("variants"))


def top_chromosome(df: DataFrame, k: int = 1) -> DataFrame:
    return variants_per_chromosome(df).orderBy(F.desc("variants"), F.asc("chr")).limit(k)


def mean_rankscore_by_codonpos(df: DataFrame) -> DataFrame:
    scored = with_avg_rankscore(df, ["codonpos"])
    return (
        scored.select(F.explode(codonpos_pieces(F.col("codonpos"))).alias("codonpos"), "avg_rankscore")
        .groupBy("codonpos")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("avg_rankscore").alias("mean_avg_rankscore"))
    )


def mean_rankscore_by_aaref(df: DataFrame) -> DataFrame:
    scored = with_avg_rankscore(df, ["aaref"])
    return (
        scored.where(F.col("aaref").isNotNull() & (F.col("aaref") != "."))
        .groupBy("aaref")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("avg_rankscore").alias("mean_avg_rankscore"))
    )


def predictions_per_codonpos(df: DataFrame) -> DataFrame:
    preds = sum((F.when(real_prediction(col_ref(c)), 1).otherwise(0) for c in pred_columns(df)), F.lit(0))
    return (
        df.select(F.explode(codonpos_pieces(col_ref("codonpos"))).alias("codonpos"), preds.alias("p"))
        .groupBy("codonpos")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("p").cast("bigint").alias("predictions"))
    )


def describe_rankscores(df: DataFrame) -> DataFrame:
    return profile.describe_columns(df, rankscore_columns(df), number_or_null)


def rankscore_correlations(df: DataFrame) -> DataFrame:
    """Which predictors agree: the correlation of every pair of rank scores, over the lines that have both."""
    ranks = rankscore_columns(df)
    return correlations(df.select(*[number_or_null(col_ref(c)).alias(c) for c in ranks]), ranks)


def profile_variant_columns(df: DataFrame) -> DataFrame:
    """Every column at a glance: missing cells (NULL, empty, 'nan', or only '.' and ';'), numbers with their range, and
    about how many different values. Numbers are cells that as a whole are one decimal number."""
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
    return profile.profile_texts(
        df,
        df.columns,
        lambda c: c.isNull() | c.rlike(r"^([.;]*|[nN][aA][nN])\z"),
        lambda c: F.when(c.rlike(number), c.try_cast("double")),
    )


def pred_missing_counts(df: DataFrame) -> DataFrame:
    return profile.missing_counts(df, pred_columns(df), ".")


def silent_predictors(df: DataFrame) -> DataFrame:
    return profile.silent_columns(df, pred_columns(df), real_prediction)


def approx_rankscore_median_by_chromosome(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and an approximate median (rank error about 1/accuracy) per chr."""
    scored = with_avg_rankscore(df, ["chr"])
    return scored.groupBy("chr").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("avg_rankscore", 0.5, accuracy).alias("median_avg_rankscore"),
    )


def top_rows(df: DataFrame, extra: str, k: int = 10, with_scores: bool = False) -> DataFrame:
    """The k lines with the highest avg_rankscore (rounded to 9 decimals for ranking), ties
    broken by the locus text and ``extra`` ascending."""
    scores = rankscore_columns(df) if with_scores else []
    scored = with_avg_rankscore(df, LOCUS + [extra] + scores)
    return (
        scored.orderBy(
            F.desc(F.round("avg_rankscore", 9)), *[F.asc(c) for c in LOCUS], F.asc(extra)
        )
        .limit(k)
    )


def top_codonpos_rows(df: DataFrame, k: int = 10) -> DataFrame:
    return top_rows(df, "codonpos", k)


def top_aaref_rows(df: DataFrame, k: int = 10) -> DataFrame:
    return top_rows(df, "aaref", k, with_scores=True)


# Looking up variant calls -------------------------------------------------------------------

#: A locus is frequent when it has more than this share of all lines; so there are at most 1 / FREQUENT of them.
FREQUENT = 1e-4
#: Pieces that the lines of a frequent locus are dealt over.
PIECES = 64


def annotate_variant_calls(calls: DataFrame, lines: DataFrame) -> DataFrame:
    """What the annotation lines say about each call (``calls``: the locus columns).

    A call matches the lines whose four locus cells equal its own as exact text. Each match gives a row with known
    true, rs_dbsnp, genename, clinvar_clnsig and avg_rankscore; lines that are identical in all columns count once.
    A call without a match, or with a NULL in its locus, gives one row with known false. Repeated calls are each kept.

    Wide lines are cut to what the answer needs, with a digest of the whole line, before anything is shuffled. The
    lines of a frequent locus are dealt over several tasks, its calls go to each of them.
    """
    found = ["rs_dbsnp", "genename", "clinvar_clnsig", "avg_rankscore"]
    digest = F.unhex(F.md5(F.to_json(F.struct(*[col_ref(c) for c in lines.columns]))))
    narrow = lines.select(
        *[col_ref(c) for c in LOCUS + found[:3]], avg_rankscore(rankscore_columns(lines)).alias("avg_rankscore"), digest.alias("digest")
    ).dropDuplicates([*LOCUS, "digest"])
    sizes = narrow.groupBy(*LOCUS).agg(F.count(F.lit(1)).alias("lines"))
    often = sizes.where(F.col("lines") > F.lit(FREQUENT * lines.count())).where(F.col("lines") > PIECES).select(*LOCUS, F.lit(PIECES).alias("pieces"))
    often = F.broadcast(often)  # at most 1 / FREQUENT rows

    pieces = F.coalesce("pieces", F.lit(1))
    dealt = narrow.join(often, LOCUS, "left").withColumn("piece", F.pmod(F.xxhash64("digest"), pieces).cast("int")).drop("pieces", "digest")
    asked = calls.select(*LOCUS).join(often, LOCUS, "left").withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1))).drop("pieces")
    known = asked.join(dealt, [*LOCUS, "piece"]).select(*LOCUS, F.lit(True).alias("known"), *found)
    nothing = [F.lit(None).cast(narrow.schema[c].dataType).alias(c) for c in found]
    unknown = calls.select(*LOCUS).join(sizes.select(*LOCUS), LOCUS, "left_anti").select(*LOCUS, F.lit(False).alias("known"), *nothing)
    return known.unionByName(unknown)


# Catalogue of predictor columns ----------------------------------------------------------


def count_catalog_predictors(catalog: DataFrame, flag_col: str = "_c2", flag: str = "true") -> DataFrame:
    return catalog.agg(F.count_if(F.coalesce(F.col(flag_col) == flag, F.lit(False))).alias("predictors"))


def flagged_names(catalog: DataFrame, name_col: str = "_c0", flag_col: str = "_c2", flag: str = "true") -> list[str]:
    """Names the catalogue flags, in catalogue order.  The catalogue describes another table's
    columns, so this list is bounded by that table's width."""
    return [r[0] for r in catalog.where(F.col(flag_col) == flag).select(name_col).collect()]


def select_catalog_predictors(df: DataFrame, catalog: DataFrame) -> DataFrame:
    names = [n for n in flagged_names(catalog) if n in df.columns]
    return df.select(*[col_ref(n) for n in names])


# Typed load --------------------------------------------------------------------------------


def clean_variants(df: DataFrame) -> DataFrame:
    """Typed, cleaned rows with per-variant summary scores (see ``load_variant_annotations``)."""
    ranks = rankscore_columns(df)
    codon = col_ref("codonpos")
    return df.select(
        col_ref("chr").alias("chr"),
        whole_number_or_null(col_ref("pos_1_based")).alias("pos"),
        col_ref("ref").alias("ref"),
        col_ref("alt").alias("alt"),
        F.concat(col_ref("hg19_pos_1_based"), F.lit("_"), col_ref("hg19_chr")).alias("hg19_chr_pos"),
        number_or_null(first_token(null_sentinel(col_ref("sift_score")))).alias("sift_score"),
        avg_rankscore(ranks).alias("avg_rankscore"),
        non_missing_count(ranks).alias("non_missing_count"),
        F.when(~is_missing(codon), F.split(codon, ";")).alias("codonpos"),
    )


CLEAN_SCHEMA = (
    "pos bigint, ref string, alt string, hg19_chr_pos string, sift_score double, "
    "avg_rankscore double, non_missing_count int, codonpos array<string>, chr string"
)


def load_variant_annotations(df: DataFrame, out_path: str, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Write the cleaned table partitioned by chromosome and return it as stored.

    Rows are not shuffled before the write: each task writes its own rows into one file per
    chromosome it holds, so a chromosome with a large share of the rows is spread over many
    tasks instead of piling into one; ``maxRecordsPerFile`` bounds file sizes.
    """
    clean_variants(df).write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).partitionBy(
        "chr"
    ).parquet(out_path)
    stored = df.sparkSession.read.schema(CLEAN_SCHEMA).parquet(out_path)
    return stored.select("chr", "pos", "ref", "alt", "hg19_chr_pos", "sift_score", "avg_rankscore", "non_missing_count", "codonpos")


# Pathogenicity model -------------------------------------------------------------------------


def held_out(folds: int = 5) -> Column:
    """Which lines are held out for testing: those whose position is a whole number with a sum of digits divisible by
    ``folds``. All lines of one position fall on the same side."""
    digits = F.split(F.when(col_ref("pos_1_based").rlike(r"^[0-9]+\z"), col_ref("pos_1_based")), "")
    total = F.aggregate(digits, F.lit(0), lambda a, d: a + F.coalesce(d.try_cast("int"), F.lit(0)))
    return F.coalesce(total % folds == 0, F.lit(False))


def clinical_label() -> Column:
    """1 for a pathogenic clinical significance, 0 for a benign one, NULL otherwise."""
    label = F.lit(None).cast("int")
    for text, value in CLINICAL_LABELS.items():
        label = F.when(col_ref("clinvar_clnsig") == text, F.lit(value)).otherwise(label)
    return label


def gene_pathogenic_share(df: DataFrame) -> DataFrame:
    """Per gene: ``labelled_lines`` (lines with a clinical label), ``pathogenic_lines`` and
    ``pathogenic_share`` (their ratio).

    A line annotated to several genes ('A;B') counts once for each distinct gene; '.' and
    empty pieces name no gene.  The counts are combined map-side, so a gene with a great
    many lines is one partial row per task.
    """
    genes = F.array_distinct(F.filter(F.split(col_ref("genename"), ";"), lambda g: (g != ".") & (g != "")))
    labelled = df.select(clinical_label().alias("label"), genes.alias("_genes")).where(F.col("label").isNotNull())
    per_gene = labelled.select("label", F.explode("_genes").alias("gene")).groupBy("gene").agg(
        F.count(F.lit(1)).alias("labelled_lines"),
        F.sum("label").cast("bigint").alias("pathogenic_lines"),
    )
    return per_gene.withColumn("pathogenic_share", F.col("pathogenic_lines") / F.col("labelled_lines"))


def labelled_lines(df: DataFrame) -> DataFrame:
    """Lines with a clinical label, their rank scores as numbers and missing-score flags."""
    ranks = rankscore_columns(df)
    label = clinical_label()
    feats = []
    for i, c in enumerate(ranks):
        v = number_or_null(col_ref(c))
        feats += [F.coalesce(v, F.lit(0.0)).alias(f"f{i}"), F.when(v.isNull(), 1.0).otherwise(0.0).alias(f"m{i}")]
    return df.select(
        *[col_ref(c) for c in LOCUS], label.alias("label"), held_out().alias("held_out"), *feats
    ).where(F.col("label").isNotNull())


def pathogenicity_classifier(df: DataFrame, max_iter: int = 100, reg: float = 0.01) -> DataFrame:
    """Train a logistic regression on the labelled lines outside the held-out fold and score
    the held-out ones: (locus, label, p_pathogenic).

    Features are the rank scores (missing as 0) plus one missing flag per score.  Training is
    Spark ML's distributed optimiser; scoring is a projection.

    The optimiser passes over the training rows once per iteration, so the labelled lines are
    parsed once and written to the shared checkpoint folder first.  The rebalance before that
    write lets adaptive execution cut them into partitions of the advisory size: each pass is
    then as many tasks as the labelled data needs, however many files the lines came from.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from quarry.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    data = labelled_lines(df)
    feature_cols = [c for c in data.columns if c[0] in "fm" and c[1:].isdigit()]
    assembled = (
        VectorAssembler(inputCols=feature_cols, outputCol="features")
        .transform(data)
        .select(*[col_ref(c) for c in LOCUS], "label", "held_out", "features")
    )
    staged = assembled.hint("rebalance").checkpoint(eager=True)
    train = staged.where(~F.col("held_out"))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg).fit(train)
    scored = model.transform(staged.where(F.col("held_out")))
    return scored.select(*LOCUS, "label", vector_to_array("probability")[1].alias("p_pathogenic"))


# Jobs over a folder of input tables ------------------------------------------------------------


def _lines(spark, folder: str) -> DataFrame:
    from quarry.sources.tables import read_heavy_table

    return read_heavy_table(spark, folder, "variant_annotations")


def _catalog(spark, folder: str) -> DataFrame:
    from quarry.sources.tables import read_table

    return read_table(spark, folder, "predictor_catalog")


def select_rankscore_columns_job(spark, folder: str) -> DataFrame:
    return select_rankscore_columns(_lines(spark, folder))


def top_aaref_rows_job(spark, folder: str) -> DataFrame:
    return top_aaref_rows(_lines(spark, folder))


def top_codonpos_rows_job(spark, folder: str) -> DataFrame:
    return top_codonpos_rows(_lines(spark, folder))


def mean_rankscore_by_codonpos_job(spark, folder: str) -> DataFrame:
    return mean_rankscore_by_codonpos(_lines(spark, folder))


def mean_rankscore_by_aaref_job(spark, folder: str) -> DataFrame:
    return mean_rankscore_by_aaref(_lines(spark, folder))


def predictions_per_codonpos_job(spark, folder: str) -> DataFrame:
    return predictions_per_codonpos(_lines(spark, folder))


def describe_rankscores_job(spark, folder: str) -> DataFrame:
    return describe_rankscores(_lines(spark, folder))


def approx_rankscore_median_by_chromosome_job(spark, folder: str) -> DataFrame:
    return approx_rankscore_median_by_chromosome(_lines(spark, folder))


def pathogenicity_classifier_job(spark, folder: str) -> DataFrame:
    return pathogenicity_classifier(_lines(spark, folder))


def gene_pathogenic_share_job(spark, folder: str) -> DataFrame:
    return gene_pathogenic_share(_lines(spark, folder))


def sift_score_stats_job(spark, folder: str) -> DataFrame:
    return sift_score_stats(_lines(spark, folder))


def merge_hg19_locus_job(spark, folder: str) -> DataFrame:
    return merge_hg19_locus(_lines(spark, folder))


def variant_avg_rankscore_job(spark, folder: str) -> DataFrame:
    return variant_avg_rankscore(_lines(spark, folder))


def variant_non_missing_count_job(spark, folder: str) -> DataFrame:
    return variant_non_missing_count(_lines(spark, folder))


def explode_codonpos_job(spark, folder: str) -> DataFrame:
    return explode_codonpos(_lines(spark, folder))


def filter_annotated_variants_job(spark, folder: str) -> DataFrame:
    return filter_annotated_variants(_lines(spark, folder))


def variants_per_chromosome_job(spark, folder: str) -> DataFrame:
    return variants_per_chromosome(_lines(spark, folder))


def top_chromosome_job(spark, folder: str) -> DataFrame:
    return top_chromosome(_lines(spark, folder))


def count_positions_differ_job(spark, folder: str) -> DataFrame:
    return count_positions_differ(_lines(spark, folder))


def position_offsets_job(spark, folder: str) -> DataFrame:
    return position_offsets(_lines(spark, folder))


def count_offset_outliers_job(spark, folder: str) -> DataFrame:
    return count_offset_outliers(_lines(spark, folder))


def rankscore_correlations_job(spark, folder: str) -> DataFrame:
    return rankscore_correlations(_lines(spark, folder))


def profile_variant_columns_job(spark, folder: str) -> DataFrame:
    return profile_variant_columns(_lines(spark, folder))


def pred_missing_counts_job(spark, folder: str) -> DataFrame:
    return pred_missing_counts(_lines(spark, folder))


def silent_predictors_job(spark, folder: str) -> DataFrame:
    return silent_predictors(_lines(spark, folder))


def count_catalog_predictors_job(spark, folder: str) -> DataFrame:
    return count_catalog_predictors(_catalog(spark, folder))


def select_catalog_predictors_job(spark, folder: str) -> DataFrame:
    return select_catalog_predictors(_lines(spark, folder), _catalog(spark, folder))

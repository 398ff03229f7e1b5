"""Variant jobs against reference SQL, plus edge cases on rows built here."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import variant_sql as vsql
from quarry.plans import variants as v
from quarry.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (v.sift_score_stats, vsql.SIFT_SCORE_STATS_SQL),
    (v.merge_hg19_locus, vsql.MERGE_HG19_LOCUS_SQL),
    (v.select_rankscore_columns, vsql.SELECT_RANKSCORE_COLUMNS_SQL),
    (v.variant_avg_rankscore, vsql.VARIANT_AVG_RANKSCORE_SQL),
    (v.variant_non_missing_count, vsql.VARIANT_NON_MISSING_COUNT_SQL),
    (v.top_codonpos_rows, vsql.TOP_CODONPOS_ROWS_SQL),
    (v.top_aaref_rows, vsql.TOP_AAREF_ROWS_SQL),
    (v.explode_codonpos, vsql.EXPLODE_CODONPOS_SQL),
    (v.mean_rankscore_by_codonpos, vsql.MEAN_RANKSCORE_BY_CODONPOS_SQL),
    (v.mean_rankscore_by_aaref, vsql.MEAN_RANKSCORE_BY_AAREF_SQL),
    (v.predictions_per_codonpos, vsql.PREDICTIONS_PER_CODONPOS_SQL),
    (v.describe_rankscores, vsql.DESCRIBE_RANKSCORES_SQL),
    (v.filter_annotated_variants, vsql.FILTER_ANNOTATED_VARIANTS_SQL),
    (v.variants_per_chromosome, vsql.VARIANTS_PER_CHROMOSOME_SQL),
    (v.top_chromosome, vsql.TOP_CHROMOSOME_SQL),
    (v.count_positions_differ, vsql.COUNT_POSITIONS_DIFFER_SQL),
    (v.position_offsets, vsql.POSITION_OFFSETS_SQL),
    (v.count_offset_outliers, vsql.COUNT_OFFSET_OUTLIERS_SQL),
    (v.pred_missing_counts, vsql.PRED_MISSING_COUNTS_SQL),
    (v.silent_predictors, vsql.SILENT_PREDICTORS_SQL),
    (v.clean_variants, vsql.LOAD_VARIANT_ANNOTATIONS_SQL),
    (v.gene_pathogenic_share, vsql.GENE_PATHOGENIC_SHARE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert_same_rows(job(read_table(spark, folder, "variant_annotations")), folder, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_catalog_jobs(spark, sf):
    folder = data_dir(sf)
    lines = read_table(spark, folder, "variant_annotations")
    catalog = read_table(spark, folder, "predictor_catalog")
    assert_same_rows(v.count_catalog_predictors(catalog), folder, vsql.COUNT_CATALOG_PREDICTORS_SQL)
    picked = v.select_catalog_predictors(lines, catalog)
    rows = catalog.toPandas()
    in_file_order = [
        name for name, flag in zip(rows["_c0"], rows["_c2"]) if flag == "true" and name in lines.columns
    ]
    assert picked.columns == in_file_order
    assert sorted(picked.columns) == sorted(vsql.PRED_COLUMNS)
    assert_same_rows(picked, folder, vsql.SELECT_CATALOG_PREDICTORS_SQL)


def _lines(spark, rows):
    cols = ["chr", "pos_1_based", "ref", "alt", "codonpos", "sift_score", "a_rankscore", "b_rankscore", "x_pred", "y_pred"]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))


def test_edge_cases(spark):
    rows = [
        ("1", "10", "A", "C", "2;2", ".;0.5", "0.5", ".", ".;.", "D"),
        ("1", "10", "A", "C", "2;2", ".;0.5", "0.5", ".", ".;.", "D"),  # repeated line counts twice
        ("2", "11", "G", "T", None, "0.25;.", "junk", "1.0", None, ".;T"),
        ("2", "12", "G", "T", ".;3", ".", None, "0", ".", "."),
    ]
    df = _lines(spark, rows)
    avg = {tuple(r[:4]): r.avg_rankscore for r in v.variant_avg_rankscore(df).collect()}
    assert avg[("1", "10", "A", "C")] == pytest.approx(0.25)
    assert avg[("2", "11", "G", "T")] == pytest.approx(0.5)
    stats = v.sift_score_stats(df).first()
    assert stats.mean_sift == pytest.approx(0.25) and stats.min_sift == stats.max_sift == pytest.approx(0.25)
    by_codon = {r.codonpos: (r.lines, r.predictions) for r in v.predictions_per_codonpos(df).collect()}
    assert by_codon == {"2": (2, 2), "3": (1, 0)}
    exploded = v.explode_codonpos(df).groupBy("codonpos").count().collect()
    assert {r.codonpos: r["count"] for r in exploded} == {"2": 4, ".": 1, "3": 1}
    assert [r.column_name for r in v.silent_predictors(df).collect()] == ["x_pred"]
    assert {r.column_name: r.missing_count for r in v.pred_missing_counts(df).collect()} == {"x_pred": 1, "y_pred": 1}
    described = {r.column_name: r for r in v.describe_rankscores(df).collect()}
    assert described["a_rankscore"].n == 2 and described["a_rankscore"].stddev == 0.0
    assert described["b_rankscore"].n == 2 and described["b_rankscore"].max == 1.0


def test_gene_share_splits_multi_gene_cells(spark):
    cols = "chr string, pos_1_based string, ref string, alt string, genename string, clinvar_clnsig string"
    rows = [
        ("1", "1", "A", "C", "G1;G2;G1", "Pathogenic"),
        ("1", "2", "A", "C", "G1", "Benign"),
        ("1", "3", "A", "C", ".", "Pathogenic"),
        ("1", "4", "A", "C", None, "Likely_benign"),
        ("1", "5", "A", "C", "G2", "Uncertain_significance"),
        ("1", "6", "A", "C", "G2;.", "Likely_pathogenic"),
    ]
    got = {r.gene: tuple(r)[1:] for r in v.gene_pathogenic_share(spark.createDataFrame(rows, cols)).collect()}
    assert got == {"G1": (2, 1, 0.5), "G2": (2, 2, 1.0)}


def test_describe_zero_count_column(spark):
    df = _lines(spark, [("1", "1", "A", "C", "1", ".", ".", ".", ".", ".")])
    d = {r.column_name: r for r in v.describe_rankscores(df).collect()}
    assert d["a_rankscore"].n == 0 and d["a_rankscore"].mean is None and d["a_rankscore"].stddev is None


def test_profiles_of_an_empty_table_keep_every_column(spark):
    df = _lines(spark, [])
    described = v.describe_rankscores(df).collect()
    assert [r.column_name for r in described] == ["a_rankscore", "b_rankscore"]
    assert all(r.n == 0 and r.mean is None and r.max is None for r in described)
    assert {r.column_name: r.missing_count for r in v.pred_missing_counts(df).collect()} == {"x_pred": 0, "y_pred": 0}
    assert [r.column_name for r in v.silent_predictors(df).collect()] == ["x_pred", "y_pred"]


def test_approx_median_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    lines = read_table(spark, folder, "variant_annotations")
    scored = v.with_avg_rankscore(lines, ["chr"]).toPandas()
    got = v.approx_rankscore_median_by_chromosome(lines).toPandas().set_index("chr")
    for chrom, grp in scored.groupby("chr"):
        values = sorted(grp.avg_rankscore)
        n = len(values)
        assert got.loc[chrom, "lines"] == n
        m = got.loc[chrom, "median_avg_rankscore"]
        ranks = [i for i, x in enumerate(values) if abs(x - m) < 1e-12]
        middle = (n - 1) / 2
        assert ranks and min(abs(r - middle) for r in ranks) <= max(1, 0.01 * n)


def _auc(pdf):
    r = pdf.p_pathogenic.rank()
    pos = pdf.label == 1
    n1, n0 = int(pos.sum()), int((~pos).sum())
    return (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_pathogenicity_classifier_held_out_auc(spark):
    lines = read_table(spark, data_dir("sf0.1"), "variant_annotations")
    scored = v.pathogenicity_classifier(lines).toPandas()
    assert len(scored) > 100
    assert scored.p_pathogenic.between(0, 1).all()
    assert _auc(scored) >= 0.85
    held = v.labelled_lines(lines).where(F.col("held_out")).count()
    assert held == len(scored)

"""Reference SQL (DuckDB dialect) stating what the variant jobs return, over the input table
registered as ``variant_annotations`` and the catalogue as ``predictor_catalog``.  Tests
compare each job with its statement here."""

from __future__ import annotations

# The 29 rank-score columns and 21 prediction columns of the annotation table, in order.
RANKSCORE_COLUMNS = [
    "sift_converted_rankscore", "sift4g_converted_rankscore", "polyphen2_hdiv_rankscore",
    "polyphen2_hvar_rankscore", "lrt_converted_rankscore", "mutationtaster_converted_rankscore",
    "mutationassessor_rankscore", "fathmm_converted_rankscore", "provean_converted_rankscore",
    "metasvm_rankscore", "metalr_rankscore", "metarnn_rankscore", "m_cap_rankscore",
    "revel_rankscore", "mutpred_rankscore", "primateai_rankscore", "deogen2_rankscore",
    "bayesdel_addaf_rankscore", "clinpred_rankscore", "list_s2_rankscore", "cadd_raw_rankscore",
    "dann_rankscore", "alphamissense_rankscore", "esm1b_rankscore", "mutformer_rankscore",
    "gerp_rs_rankscore", "phylop100way_vertebrate_rankscore",
    "phastcons100way_vertebrate_rankscore", "siphy_29way_logodds_rankscore",
]
PRED_COLUMNS = [
    "sift_pred", "sift4g_pred", "polyphen2_hdiv_pred", "polyphen2_hvar_pred", "lrt_pred",
    "mutationtaster_pred", "mutationassessor_pred", "fathmm_pred", "provean_pred", "metasvm_pred",
    "metalr_pred", "metarnn_pred", "m_cap_pred", "primateai_pred", "deogen2_pred",
    "bayesdel_addaf_pred", "clinpred_pred", "list_s2_pred", "alphamissense_pred", "esm1b_pred",
    "mutformer_pred",
]


def _num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _whole(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"


AVG_RANKSCORE = "((" + " + ".join(f"COALESCE({_num(c)}, 0)" for c in RANKSCORE_COLUMNS) + f") / {len(RANKSCORE_COLUMNS)}.0)"
NON_MISSING = "(" + " + ".join(f"(CASE WHEN {c} IS NULL OR {c} = '.' THEN 0 ELSE 1 END)" for c in RANKSCORE_COLUMNS) + ")"
PREDICTIONS = "(" + " + ".join(
    f"(CASE WHEN {c} IS NOT NULL AND regexp_matches({c}, '[^.;]') THEN 1 ELSE 0 END)" for c in PRED_COLUMNS
) + ")"
ANNOTATED = " AND ".join(
    [f"{c} IS NOT NULL AND {c} <> '.'" for c in
     ["chr", "pos_1_based", "ref", "alt", "aaref", "aaalt", "genename", "ensembl_transcriptid", "ensembl_proteinid"]]
    + ["rs_dbsnp IS NOT NULL AND rs_dbsnp NOT IN ('.', 'nan')"]
    + [f"{c} IS NOT NULL AND {c} <> '.;.;'" for c in ["ensembl_geneid", "uniprot_acc", "uniprot_entry"]]
)
PIECES = "list_distinct(list_filter(string_split(codonpos, ';'), lambda p: p <> '.' AND p <> ''))"
LOCUS = "chr, pos_1_based, ref, alt"

SIFT_SCORE_STATS_SQL = f"""
SELECT avg(s) AS mean_sift, min(s) AS min_sift, max(s) AS max_sift
FROM (SELECT {_num("CASE WHEN sift_score = '.' THEN NULL ELSE split_part(sift_score, ';', 1) END")} AS s
      FROM variant_annotations)
"""

MERGE_HG19_LOCUS_SQL = f"SELECT {LOCUS}, hg19_pos_1_based || '_' || hg19_chr AS hg19_chr_pos FROM variant_annotations"

SELECT_RANKSCORE_COLUMNS_SQL = f"SELECT {LOCUS}, {', '.join(RANKSCORE_COLUMNS)} FROM variant_annotations"

VARIANT_AVG_RANKSCORE_SQL = f"SELECT {LOCUS}, codonpos, {AVG_RANKSCORE} AS avg_rankscore FROM variant_annotations"

VARIANT_NON_MISSING_COUNT_SQL = f"SELECT {LOCUS}, CAST({NON_MISSING} AS INTEGER) AS non_missing_count FROM variant_annotations"

TOP_CODONPOS_ROWS_SQL = f"""
SELECT {LOCUS}, codonpos, avg_rankscore FROM (
  SELECT {LOCUS}, codonpos, {AVG_RANKSCORE} AS avg_rankscore FROM variant_annotations)
ORDER BY round(avg_rankscore, 9) DESC, chr, pos_1_based, ref, alt, codonpos NULLS FIRST
LIMIT 10
"""

TOP_AAREF_ROWS_SQL = f"""
SELECT {LOCUS}, aaref, {', '.join(RANKSCORE_COLUMNS)}, avg_rankscore FROM (
  SELECT *, {AVG_RANKSCORE} AS avg_rankscore FROM variant_annotations)
ORDER BY round(avg_rankscore, 9) DESC, chr, pos_1_based, ref, alt, aaref NULLS FIRST
LIMIT 10
"""

EXPLODE_CODONPOS_SQL = f"""
SELECT {LOCUS}, unnest(string_split(codonpos, ';')) AS codonpos, {AVG_RANKSCORE} AS avg_rankscore
FROM variant_annotations WHERE codonpos IS NOT NULL
"""

MEAN_RANKSCORE_BY_CODONPOS_SQL = f"""
SELECT codonpos, count(*) AS lines, avg(avg_rankscore) AS mean_avg_rankscore FROM (
  SELECT unnest({PIECES}) AS codonpos, {AVG_RANKSCORE} AS avg_rankscore FROM variant_annotations
  WHERE codonpos IS NOT NULL)
GROUP BY codonpos
"""

MEAN_RANKSCORE_BY_AAREF_SQL = f"""
SELECT aaref, count(*) AS lines, avg({AVG_RANKSCORE}) AS mean_avg_rankscore
FROM variant_annotations WHERE aaref IS NOT NULL AND aaref <> '.'
GROUP BY aaref
"""

PREDICTIONS_PER_CODONPOS_SQL = f"""
SELECT codonpos, count(*) AS lines, sum(p) AS predictions FROM (
  SELECT unnest({PIECES}) AS codonpos, {PREDICTIONS} AS p FROM variant_annotations
  WHERE codonpos IS NOT NULL)
GROUP BY codonpos
"""

DESCRIBE_RANKSCORES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({_num(c)}) AS n, avg({_num(c)}) AS mean, "
    f"stddev_samp({_num(c)}) AS stddev, min({_num(c)}) AS min, max({_num(c)}) AS max FROM variant_annotations"
    for c in RANKSCORE_COLUMNS
)

FILTER_ANNOTATED_VARIANTS_SQL = f"SELECT {LOCUS}, rs_dbsnp, genename FROM variant_annotations WHERE {ANNOTATED}"

VARIANTS_PER_CHROMOSOME_SQL = f"SELECT chr, count(*) AS variants FROM variant_annotations WHERE {ANNOTATED} GROUP BY chr"

TOP_CHROMOSOME_SQL = f"""
SELECT chr, count(*) AS variants FROM variant_annotations WHERE {ANNOTATED}
GROUP BY chr ORDER BY variants DESC, chr LIMIT 1
"""

COUNT_POSITIONS_DIFFER_SQL = """
SELECT count(*) AS positions_differ FROM variant_annotations
WHERE hg18_pos_1_based IS NOT NULL AND hg19_pos_1_based IS NOT NULL AND hg18_pos_1_based <> hg19_pos_1_based
"""

POSITION_OFFSETS_SQL = f"""
SELECT {LOCUS}, df_18, df_19, df_18 - df_19 AS difference FROM (
  SELECT {LOCUS}, {_whole("hg18_pos_1_based")} - {_whole("pos_1_based")} AS df_18,
         {_whole("hg19_pos_1_based")} - {_whole("pos_1_based")} AS df_19
  FROM variant_annotations WHERE {ANNOTATED})
"""

COUNT_OFFSET_OUTLIERS_SQL = f"""
SELECT count(*) AS offset_outliers FROM ({POSITION_OFFSETS_SQL})
WHERE difference IS NOT NULL AND difference <> -10137
"""

PRED_MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '.') AS missing_count FROM variant_annotations"
    for c in PRED_COLUMNS
)

SILENT_PREDICTORS_SQL = "SELECT column_name FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_matches({c}, '[^.;]')) AS v "
    f"FROM variant_annotations"
    for c in PRED_COLUMNS
) + "\n) WHERE v = 0"

COUNT_CATALOG_PREDICTORS_SQL = "SELECT count(*) FILTER (WHERE _c2 = 'true') AS predictors FROM predictor_catalog"

SELECT_CATALOG_PREDICTORS_SQL = f"SELECT {', '.join(PRED_COLUMNS)} FROM variant_annotations"

SCAN_CATALOG_HEADERLESS_SQL = "SELECT NULLIF(_c0, '') AS _c0, NULLIF(_c1, '') AS _c1, NULLIF(_c2, '') AS _c2 FROM predictor_catalog"

LOAD_VARIANT_ANNOTATIONS_SQL = f"""
SELECT chr, {_whole("pos_1_based")} AS pos, ref, alt,
       hg19_pos_1_based || '_' || hg19_chr AS hg19_chr_pos,
       {_num("CASE WHEN sift_score = '.' THEN NULL ELSE split_part(sift_score, ';', 1) END")} AS sift_score,
       {AVG_RANKSCORE} AS avg_rankscore, CAST({NON_MISSING} AS INTEGER) AS non_missing_count,
       CASE WHEN codonpos IS NULL OR codonpos = '.' THEN NULL ELSE string_split(codonpos, ';') END AS codonpos
FROM variant_annotations
"""

GENE_PATHOGENIC_SHARE_SQL = """
WITH labelled AS (
    SELECT CASE
               WHEN clinvar_clnsig IN ('Pathogenic', 'Likely_pathogenic', 'Pathogenic/Likely_pathogenic') THEN 1
               WHEN clinvar_clnsig IN ('Benign', 'Likely_benign', 'Benign/Likely_benign') THEN 0
           END AS label,
           list_distinct(list_filter(string_split(genename, ';'), lambda g: g <> '.' AND g <> '')) AS genes
    FROM variant_annotations
)
SELECT gene, count(*) AS labelled_lines, CAST(sum(label) AS BIGINT) AS pathogenic_lines,
       sum(label) / count(*) AS pathogenic_share
FROM (SELECT label, unnest(genes) AS gene FROM labelled WHERE label IS NOT NULL)
GROUP BY gene
"""

RANKSCORE_CORRELATIONS_SQL = (
    "WITH v AS MATERIALIZED (SELECT " + ", ".join(f"{_num(c)} AS {c}" for c in RANKSCORE_COLUMNS) + " FROM variant_annotations)\n"
    + "\nUNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b}) AS n, "
        f"CASE WHEN min({a}) FILTER ({b} IS NOT NULL) < max({a}) FILTER ({b} IS NOT NULL) "
        f"AND min({b}) FILTER ({a} IS NOT NULL) < max({b}) FILTER ({a} IS NOT NULL) THEN corr({a}, {b}) END AS correlation FROM v"
        for a in sorted(RANKSCORE_COLUMNS) for b in sorted(RANKSCORE_COLUMNS) if a < b
    )
)

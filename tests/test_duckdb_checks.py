"""Each job with a DuckDB statement of its result, compared over whole tables."""

import pytest

from conftest import as_rows, duck
from pipecleaner.plans import catalog_jobs as cj
from pipecleaner.plans import duckdb_sql as sql
from pipecleaner.plans import export_jobs as ej
from pipecleaner.plans import text_jobs as tj

CASES = [
    (tj.fill_blank_report, sql.FILLED_RULE_TEXT_SQL),
    (tj.decode_entities_report, sql.DECODED_ENTITIES_SQL),
    (tj.br_to_newline_report, sql.BREAKS_AS_NEWLINES_SQL),
    (tj.strip_tags_report, sql.TAGS_STRIPPED_SQL),
    (tj.normalize_punctuation_report, sql.PUNCTUATION_NORMALIZED_SQL),
    (tj.strip_non_ascii_report, sql.NON_ASCII_STRIPPED_SQL),
    (tj.normalize_newlines_report, sql.NEWLINES_NORMALIZED_SQL),
    (tj.trim_line_edges_report, sql.LINE_EDGES_TRIMMED_SQL),
    (tj.collapse_blank_lines_report, sql.BLANK_LINES_COLLAPSED_SQL),
    (tj.trim_edges_report, sql.EDGES_TRIMMED_SQL),
    (cj.cleaned_definitions, sql.CLEANED_DEFINITIONS_SQL),
    (cj.keyed_link_types, sql.KEYED_LINK_TYPES_SQL),
    (cj.inline_groups_with_empty_factions, sql.INLINE_GROUPS_WITH_EMPTY_FACTIONS_SQL),
    (cj.generated_id_text, sql.GENERATED_ID_TEXT_SQL),
    (cj.definition_link_pairs, sql.DEFINITION_LINK_PAIRS_SQL),
    (cj.catalog_candidates, sql.CATALOG_CANDIDATES_SQL),
    (cj.id_collisions, sql.ID_COLLISIONS_SQL),
    (ej.current_deliveries, sql.CURRENT_DELIVERIES_SQL),
    (ej.manifest_run_times, sql.MANIFEST_RUN_TIMES_SQL),
    (ej.stored_sync_state, sql.STORED_SYNC_STATE_SQL),
    (ej.line_number_gaps, sql.LINE_NUMBER_GAPS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_dir, job, query, scale):
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder).toPandas()
    cols = list(got.columns)
    want = duck(folder).execute(query).df()[cols]
    assert as_rows(got, cols) == as_rows(want, cols)

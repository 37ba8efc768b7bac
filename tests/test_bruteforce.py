"""Text, archive, JSON and release jobs against the plain-Python versions, on the
real tables."""

import pandas as pd
import pytest

from stationlake.plans import analysis, archives, catalog, config, jobs
from tests import bruteforce as B
from tests.conftest import data_root
from tests.frames import assert_same_rows

FOLDERS = ["odd", "sf0.01"]


def frame(rows, cols):
    return pd.DataFrame([list(r) for r in rows], columns=cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalogue_text_jobs(spark, folder):
    base = f"{data_root()}/{folder}"
    text = B.catalog_text(base)
    assert_same_rows(catalog.text_line_scan(spark, base).toPandas(), frame(text, ["line_no", "value"]))
    kept = [(n, t) for n, t in text if not any(m in t for m in ("STATIONS_ID;", "Stations_id", "-----------"))]
    assert_same_rows(catalog.drop_marker_lines(spark, base).toPandas(), frame(kept, ["line_no", "value"]))
    rel = B.release_rows(base)
    assert_same_rows(catalog.fixed_width_to_table(spark, base).toPandas(), frame(rel, ["line_no", *B.STATION]))
    assert_same_rows(jobs.ingest_stations(spark, base).toPandas(), frame([r[1:] for r in rel], B.STATION))
    both = B.catalog_rows(base) + [r[1:] for r in rel]
    assert_same_rows(catalog.append_rows(spark, base).toPandas(), frame(both, B.STATION))


@pytest.mark.parametrize("folder", FOLDERS)
def test_release_jobs(spark, folder):
    base = f"{data_root()}/{folder}"
    assert_same_rows(catalog.catalog_release_diff(spark, base).toPandas(),
                     frame(B.release_diff(base), ["sid", "change", "fields"]))
    assert_same_rows(jobs.upsert_station_catalog(spark, base).toPandas(), frame(B.upsert_catalog(base), B.STATION))
    cols = ["sid", "valid_from", *B.STATION[1:], "valid_to", "is_current"]
    assert_same_rows(catalog.station_history_scd(spark, base).toPandas(), frame(B.scd(base), cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_jobs(spark, folder):
    base = f"{data_root()}/{folder}"
    lines, _ = B.scan(base)
    assert_same_rows(archives.zip_member_scan(spark, base).toPandas(),
                     frame(lines, ["path", "member", "line_no", "value"]))
    rows = B.archive_rows(base)
    assert_same_rows(archives.delimited_to_table(spark, base).toPandas(),
                     frame(rows, ["path", "member", "line_no", *B.OBS]))
    assert_same_rows(jobs.ingest_observations(spark, base).toPandas(), frame([r[3:] for r in rows], B.OBS))
    assert_same_rows(archives.validate_archives(spark, base).toPandas(),
                     frame(B.problems(base), ["path", "member", "line_no", "reason", "text"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_cleaning_jobs(spark, folder):
    base = f"{data_root()}/{folder}"
    lines, _ = B.scan(base)
    full = [(p, m, n, t.split(";")) for p, m, n, t in lines if "STATIONS_ID;" not in t and len(t.split(";")) >= 18]
    ints = [(p, m, n, B.unmark(B.to_int(f[2])), B.unmark(B.to_int(f[5]))) for p, m, n, f in full]
    assert_same_rows(archives.clean_int_columns(spark, base).toPandas(),
                     frame(ints, ["path", "member", "line_no", "qn_3", "qn_4"]))
    dbl_cols = [c for c in B.OBS[2:] if c not in ("qn_3", "qn_4")]
    idx = {c: i for i, c in enumerate(B.OBS)}
    dbls = [(p, m, n, *[B.unmark(B.to_double(f[idx[c]])) for c in dbl_cols]) for p, m, n, f in full]
    assert_same_rows(archives.clean_double_columns(spark, base).toPandas(),
                     frame(dbls, ["path", "member", "line_no", *dbl_cols]))
    dates = [(p, m, n, f[1].strip(B.BLANKS), B.to_date(f[1])) for p, m, n, f in full]
    assert_same_rows(archives.parse_date_columns(spark, base).toPandas(),
                     frame(dates, ["path", "member", "line_no", "raw", "date"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_observations(spark, folder):
    base = f"{data_root()}/{folder}"
    assert_same_rows(jobs.upsert_recent_observations(spark, base).toPandas(),
                     frame(B.upsert_observations(base), B.OBS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_revisions_and_refresh(spark, folder):
    base = f"{data_root()}/{folder}"
    assert_same_rows(jobs.observation_revisions(spark, base).toPandas(),
                     frame(B.revisions(base), ["sid", "date", "change", "measures", "path"]))
    assert_same_rows(jobs.refresh_climate_store(spark, base).toPandas(),
                     frame(B.overview(base), ["sid", "wsname", "state", "last_date", "tavg", "tvar", "tskewness", "tkurtosis", "tcount"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_periods_and_soil_water(spark, folder):
    base = f"{data_root()}/{folder}"
    assert_same_rows(jobs.redelivery_requests(spark, base).toPandas(),
                     frame(B.redelivery(base), ["sid", "first_date", "last_date", "days", "wsname"]))
    assert_same_rows(analysis.soil_water_deficit(spark, base).toPandas(),
                     frame(B.soil_water(base), ["sid", "year", "days", "max_deficit", "max_date", "dry_days", "end_deficit"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_configuration_jobs(spark, folder):
    base = f"{data_root()}/{folder}"
    elems = B.config_elements(base)
    cols = ["object", "outPath", "pqFile", "inPath", "inFile", "catalogFile", "wsStation", "note"]
    scan = [(p, *[tuple(e[c]) if c == "wsStation" and c in e else e.get(c) for c in cols]) for p, _, e in elems]
    assert_same_rows(config.json_multiline_scan(spark, base).toPandas(), frame(scan, ["path", *cols]))
    look = [(p, e["object"], e.get("outPath"), e.get("pqFile")) for p, _, e in elems
            if isinstance(e.get("object"), str) and e["object"].strip(" ") == "Data"]
    assert_same_rows(config.keyed_lookup(spark, base).toPandas(), frame(look, ["path", "object", "outPath", "pqFile"]))
    first = {}
    for p, pos, e in elems:
        if "object" in e and e["object"].strip() not in first:
            first[e["object"].strip()] = e
    settings = [(k, *[tuple(e[c]) if c == "wsStation" and c in e else e.get(c) for c in cols[1:7]])
                for k, e in first.items()]
    assert_same_rows(config.config_settings(spark, base).toPandas(), frame(settings, cols[:7]))

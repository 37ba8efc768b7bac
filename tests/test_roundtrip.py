"""Round trip: typed observation rows rendered as delivered text parse back unchanged,
however the lines are spread over archives and whatever padding they carry."""

import datetime as dt
import io
import zipfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationlake.operators import records
from stationlake.schemas import OBSERVATION_COLUMNS, observation_fields
from stationlake.sources.zip_members import member_lines, zip_lines

HEADER = "STATIONS_ID;DATE;QN_3;FX;FM;QN_4;RSK;RSKF;SDK;SHK_TAG;NM;VPM;PM;TMK;UPM;TXK;TNK;TGK;eor"

measure = st.one_of(st.none(), st.floats(min_value=-500, max_value=2000, allow_nan=False).map(lambda v: round(v, 1)))
quality = st.one_of(st.none(), st.sampled_from([1, 3, 5, 10]))
row = st.tuples(
    st.integers(min_value=0, max_value=99999),
    st.dates(min_value=dt.date(1881, 1, 1), max_value=dt.date(2026, 12, 31)),
    *[quality if kind == "int" else measure for name, _, kind in observation_fields()[2:]],
)


def render(r, width, end):
    out = []
    for (name, _, kind), v in zip(observation_fields(), r):
        if name == "date":
            text = v.strftime("%Y%m%d")
        elif v is None:
            text = "-999"
        else:
            text = str(v)
        out.append(text.rjust(width))
    return ";".join(out) + ";eor"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=30), parts=st.integers(1, 4),
       width=st.integers(0, 8), crlf=st.booleans())
def test_render_then_parse_returns_the_rows(spark, rows, parts, width, crlf):
    rows = [tuple(v if v != -999.0 else None for v in r) for r in rows]
    end = "\r\n" if crlf else "\n"
    archives = []
    for p in range(parts):
        chunk = rows[p::parts]
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            body = end.join([HEADER] + [render(r, width, end) for r in chunk]) + end
            z.writestr(f"produkt_klima_tag_{p}.txt", body.encode("iso-8859-1"))
        archives.append((f"/a/{p}.zip", buf.getvalue()))
    df = spark.createDataFrame(archives, "path string, content binary")
    parsed = records.delimited_to_table(member_lines(zip_lines(df)), keep=()).select(*OBSERVATION_COLUMNS)
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r)

    got = sorted((tuple(r) for r in parsed.collect()), key=key)
    assert got == sorted(rows, key=key)

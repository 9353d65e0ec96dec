"""Exact round trips: records formatted as the feeds deliver them parse back."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farpoint.sources.sales_text import classify_sales_lines, typed_sales
from farpoint.sources.tables import TXN_TEXT_SCHEMA

records = st.fixed_dictionaries({
    "wk_id": st.integers(201601, 201852),
    "trans_dt": st.integers(20160102, 20171229),
    "fcc_cd": st.integers(100000, 999999),
    "shop_cd": st.integers(1, 99999),
    "trans_typ_nbr": st.sampled_from([10, 20, 31, 45, 90]),
    "trans_qty": st.integers(-50, 500),
    "cents": st.integers(-100000, 10000000),
    "label": st.sampled_from([0, 1]),
    "sep": st.sampled_from([",", ";"]),
    "pad_shop": st.booleans(),
    "one_decimal": st.booleans(),
    "spaces": st.booleans(),
    "cr": st.booleans(),
})


def _format(r: dict) -> tuple[str, float]:
    amount = r["cents"] / 100
    if r["one_decimal"] and r["cents"] % 10 == 0:
        amount_text = f"{amount:.1f}"
    else:
        amount_text = f"{amount:.2f}"
    shop = f"{r['shop_cd']:05d}" if r["pad_shop"] else str(r["shop_cd"])
    fields = [str(r["wk_id"]), str(r["trans_dt"]), str(r["fcc_cd"]), shop, str(r["trans_typ_nbr"]),
              str(r["trans_qty"]), amount_text, str(r["label"])]
    if r["spaces"]:
        fields = [f" {f} " for f in fields]
    return r["sep"].join(fields) + ("\r" if r["cr"] else ""), float(amount_text)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, min_size=1, max_size=60))
def test_formatted_sales_lines_parse_back(spark, batch):
    rows, expected = [], []
    for i, r in enumerate(batch):
        text, amount = _format(r)
        rows.append((i, "feed/generated.csv", i + 1, text))
        expected.append((i, r["wk_id"], r["trans_dt"], r["fcc_cd"], r["shop_cd"], r["trans_typ_nbr"],
                         r["trans_qty"], amount, r["label"]))
    df = spark.createDataFrame(rows, TXN_TEXT_SCHEMA)
    got = typed_sales(classify_sales_lines(df)).orderBy("line_id").collect()
    assert [(g["line_id"], g["wk_id"], g["trans_dt"], g["fcc_cd"], g["shop_cd"], g["trans_typ_nbr"],
             g["trans_qty"], g["trans_amt"], g["label"]) for g in got] == expected


texts = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABC_-.", min_size=1, max_size=8)


def _connection_record(draw_ints, draw_rates, draw_texts):
    from farpoint.sources.tables import CONNECTION_FIELDS
    record, ints, rates, words = [], iter(draw_ints), iter(draw_rates), iter(draw_texts)
    for _, kind in CONNECTION_FIELDS:
        if kind == "long":
            record.append(next(ints))
        elif kind == "double":
            record.append(next(rates))
        else:
            record.append(next(words))
    return record


connection_records = st.builds(
    _connection_record,
    st.lists(st.integers(0, 10**12), min_size=23, max_size=23),
    st.lists(st.integers(0, 100).map(lambda v: v / 100), min_size=15, max_size=15),
    st.lists(texts, min_size=4, max_size=4),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(connection_records, min_size=1, max_size=40), st.booleans())
def test_formatted_connection_lines_parse_back(spark, batch, cr):
    from farpoint.sources.connection_text import typed_connections
    from farpoint.sources.tables import CONN_LINES_SCHEMA, CONNECTION_FIELDS

    def fmt(v, kind):
        return f"{v:.2f}" if kind == "double" else str(v)

    rows = []
    for i, rec in enumerate(batch):
        line = ",".join(fmt(v, kind) for v, (_, kind) in zip(rec, CONNECTION_FIELDS))
        rows.append((i, "capture/generated.data", line + ("\r" if cr else "")))
    got = typed_connections(spark.createDataFrame(rows, CONN_LINES_SCHEMA)).orderBy("line_id").collect()
    assert [[g[name] for name, _ in CONNECTION_FIELDS] for g in got] == batch

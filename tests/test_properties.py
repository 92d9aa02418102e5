"""Properties over generated rows, and plan-level cost checks."""

from __future__ import annotations

import datetime
from hypothesis import strategies as st

from helpers import NOW, T0, ledger, ledger_row, table

names = st.text(alphabet="aB .3pdfmP4", max_size=10)
sizes = st.integers(min_value=0, max_value=300_000_000)


statuses = st.sampled_from(["completed", "processing", "error", "failed", None])
contents = st.sampled_from([None, "", " ", "text"])


def _plan_text(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_page_and_stuck_bounds_reach_the_scan(spark, scratch):
    from scriptorium.operators import reports

    path = f"{scratch}/ledger"
    rows = [ledger_row(f"d{i}", f"/m/{i}.pdf", "processing", ftype=".pdf",
                       ts=T0 + datetime.timedelta(minutes=i)) for i in range(60)]
    ledger(spark, rows).write.parquet(path)
    stored = spark.read.schema(ledger(spark, []).schema).parquet(path)
    page = _plan_text(reports.list_recent_documents(stored, 50))
    assert "GreaterThanOrEqual(upload_timestamp" in page
    stuck = _plan_text(reports.stuck_processing_documents(stored, NOW))
    assert "LessThanOrEqual(upload_timestamp" in stuck

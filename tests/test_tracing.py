import re
from collections import defaultdict

import pytest

from forgeline.plans import load

UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def plain(engine_id):
    """The id in lower case without its pair of braces, or None if it is no UUID."""
    text = (engine_id or "").lower()
    text = text[1:-1] if text[:1] + text[-1:] == "{}" else text
    return text if UUID.fullmatch(text) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trace_agrees_with_the_queries_it_joins(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stored = spark.read.parquet(f"{data_dir}/production_facts.parquet").collect()
    new = load.new_fact_rows(spark, data_dir).collect()
    sources = {
        "raw_rows": load.raw_value_parsing(spark, data_dir).collect(),
        "stored_facts": stored,
        "new_facts": new,
        "anomalies": spark.read.parquet(f"{data_dir}/logged_anomalies.parquet").select("engine_id").collect(),
    }
    expected = defaultdict(lambda: dict.fromkeys(sources, 0))
    for name, rows in sources.items():
        for row in rows:
            expected[plain(row.engine_id)][name] += 1
    expected.pop(None, None)
    facts = defaultdict(list)
    for row in stored + new:
        facts[plain(row.engine_id)].append(row)

    found = load.engine_trace(spark, data_dir).collect()
    assert {r.engine_id: {name: r[name] for name in sources} for r in found} == dict(expected)
    assert len(found) == len(expected)
    for r in found:
        own = facts[r.engine_id]
        assert r.raw_rows == r.rejected_rows + r.new_facts
        assert r.machine_ids == sorted({f.machine_id for f in own}) and r.operator_ids == sorted({f.operator_id for f in own})
        assert r.defective == (any(f.defect_flag for f in own) if own else None)
        days = [f.date_id for f in own]
        assert (r.first_date_id, r.last_date_id) == ((min(days), max(days)) if days else (None, None))

"""CSV landing files whose columns come in different orders. All rows are made up for the test."""

import csv
import os

import pytest

from forgeline.plans.landing import import_landing_csv
from forgeline.schemas import RAW_COLUMNS
from forgeline.sources.raw import USUAL_COLUMNS, positional_cells, read_gateway_csv
from forgeline.sources.warehouse import Warehouse
from forgeline.streaming.ingest import ingested_facts, start_fact_ingest


def write(folder, name, columns, rows, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        writer = csv.writer(fh, lineterminator=end)
        writer.writerow(columns)
        writer.writerows([[row.get(c, "extra") for c in columns] for row in rows])


def unit(i, **values):
    row = dict(zip(RAW_COLUMNS, [f"00000000-0000-4000-8000-{i:012d}", "1", "100", "500", "90", "300", "False", "0", "2026-01-01 08:00:00"]))
    return row | values


def texts(spark, folder):
    rows = read_gateway_csv(spark, folder).collect()
    return sorted((os.path.basename(r.batch_file), *[r[c] for c in RAW_COLUMNS]) for r in rows)


def test_each_file_is_bound_by_its_own_header(spark, scratch_dir):
    odd = unit(3, engine_id='a "b", c\r\nd\\', torque_value=" 5,0 ", defect_flag="\n")
    write(scratch_dir, "a.csv", RAW_COLUMNS, [unit(1), unit(1)])
    write(f"{scratch_dir}/deeper", "b.csv", [*reversed(RAW_COLUMNS)], [unit(2), odd])
    write(scratch_dir, "c.csv", ["new", *RAW_COLUMNS[4:], "Engine_ID", *RAW_COLUMNS[:4], "new"], [unit(4)])
    write(scratch_dir, "d.csv", RAW_COLUMNS, [])
    expected = [("a.csv", unit(1)), ("a.csv", unit(1)), ("b.csv", unit(2)), ("b.csv", odd), ("c.csv", unit(4))]
    assert texts(spark, scratch_dir) == sorted((name, *row.values()) for name, row in expected)
    typed = import_landing_csv(spark, scratch_dir).where("engine_id LIKE '%2'").first()
    assert (typed["assembly_line"], typed["torque_value"], typed["defect_flag"]) == (1, 500.0, False)


def test_files_may_end_lines_in_two_characters(spark, scratch_dir):
    write(scratch_dir, "a.csv", RAW_COLUMNS, [unit(1, engine_id="a\r\nb"), unit(2)], end="\r\n")
    assert texts(spark, scratch_dir) == [("a.csv", *unit(2).values()), ("a.csv", *unit(1, engine_id="a\nb").values())]


def test_empty_fields_and_short_records_are_null(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w") as fh:
        fh.write(",".join(RAW_COLUMNS) + "\nx,,3\n")
    row = read_gateway_csv(spark, scratch_dir).first()
    assert [row[c] for c in RAW_COLUMNS] == ["x", None, "3", *[None] * 6]


def test_missing_columns_are_named_by_file(spark, scratch_dir):
    write(scratch_dir, "good.csv", RAW_COLUMNS, [unit(1)])
    write(scratch_dir, "bad.csv", [c for c in RAW_COLUMNS if c not in ("torque_value", "assembly_line")], [unit(2)])
    with pytest.raises(ValueError, match=r"bad\.csv: \['assembly_line', 'torque_value'\]$"):
        read_gateway_csv(spark, scratch_dir)


def test_empty_file_missing_path_and_too_many_columns(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_gateway_csv(spark, f"{scratch_dir}/nowhere")
    write(f"{scratch_dir}/wide", "wide.csv", [*RAW_COLUMNS, *[f"more{i}" for i in range(60)]], [unit(1)])
    with pytest.raises(ValueError, match="64 columns or more"):
        read_gateway_csv(spark, f"{scratch_dir}/wide")
    os.makedirs(f"{scratch_dir}/empty")
    open(f"{scratch_dir}/empty/none.csv", "w").close()
    with pytest.raises(ValueError, match=r"none\.csv: \['assembly_line', .*'torque_value'\]"):
        read_gateway_csv(spark, f"{scratch_dir}/empty")


def test_columns_far_to_the_right_are_found(spark, scratch_dir):
    write(scratch_dir, "a.csv", RAW_COLUMNS, [unit(1)])
    write(scratch_dir, "b.csv", [*RAW_COLUMNS[:5], *[f"more{i}" for i in range(30)], *RAW_COLUMNS[5:]], [unit(2)])
    assert {len(r.cells) for r in positional_cells(spark.read, scratch_dir, USUAL_COLUMNS).collect()} == {USUAL_COLUMNS}
    assert texts(spark, scratch_dir) == [("a.csv", *unit(1).values()), ("b.csv", *unit(2).values())]


def test_stream_binds_by_header_too(spark, scratch_dir):
    write(f"{scratch_dir}/landing", "a.csv", RAW_COLUMNS, [unit(1)])
    write(f"{scratch_dir}/landing", "b.csv", ["new", *reversed(RAW_COLUMNS)], [unit(2, torque_value="510"), unit(3)])
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse")
    warehouse.reset()
    query = start_fact_ingest(spark, f"{scratch_dir}/landing", warehouse.root, f"{scratch_dir}/checkpoint", file_format="csv")
    query.awaitTermination()
    facts = {(r.engine_id[-1], float(r.torque_value)) for r in ingested_facts(spark, warehouse.root, 0).collect()}
    assert facts == {("1", 500.0), ("2", 510.0), ("3", 500.0)}

"""Jobs over segment files: period selection, loading and reloading."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mentionflow.__main__ import main
from mentionflow.plans import archive, segments
from mentionflow.session import new_work_dir
from mentionflow.sources import segments as S
from tests.conftest import data_root
from tests.oracle import rows_of_spark


def line(record_id, date, names):
    """A made-up record line."""
    return "\t".join([record_id, date, *[""] * 21, names, "x"])


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "20240101000000.gkg.csv").write_text(line("a-1", "20240101000000", "A,1;B,2;A,3") + "\n" + line("a-2", "bad", "C,1") + "\n")
    (tmp_path / "20240102000000.gkg.csv").write_text(line("b-1", "20240102000000", '"B,1;B,2;C"') + "\n\n" + line("b-2", "20240101120000", "B,9") + "\r\n")
    return tmp_path


def test_period_by_file_folder_or_glob(spark, folder):
    top = lambda *args: sorted((str(r.day), r.topic, r.n, r.pos) for r in archive.archive_top_topics(spark, *args).collect())
    first = [("2024-01-01", "A", 2, 1), ("2024-01-01", "B", 1, 2)]
    second = [("2024-01-01", "B", 1, 1), ("2024-01-02", "B", 2, 1), ("2024-01-02", "C", 1, 2)]
    assert top(f"{folder}/20240101000000.gkg.csv") == first
    assert top(f"{folder}/2024010[13]*") == first
    assert top(str(folder), "20240102*") == second
    both = [("2024-01-01", "A", 2, 1), ("2024-01-01", "B", 2, 2), *second[1:]]
    assert top(str(folder)) == both
    out = str(folder / "out")
    assert main(["run", "archive_top_topics", "--input", f"{folder}/*.csv", "--output", out]) == 0
    assert spark.read.parquet(out).count() == len(both)


def expected_outcomes(spark, base):
    typed = {(r.segment, r.line_no): r for r in segments.scan_gkg_tsv(spark, base).collect()}
    short = {(r.segment, r.line_no) for r in segments.malformed_lines(spark, base).collect()}
    seen, out = set(), {}
    for r in spark.read.parquet(f"{base}/gkg_lines.parquet").orderBy("segment", "line_no").collect():
        key = (r.segment, r.line_no)
        row = typed.get(key)
        record_id, date = (row.gkgrecordid, row.date) if row else (None, None)
        outcome = "short" if key in short else "no_id" if record_id is None else "bad_date" if date is None else "repeated" if record_id in seen else "stored"
        if outcome == "stored":
            seen.add(record_id)
        out[key] = (record_id, date and date.date(), outcome)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_line_has_one_outcome_and_reloading_changes_nothing(spark, folder):
    base, target = os.path.join(data_root(), folder), new_work_dir(spark, "archive")
    want = expected_outcomes(spark, base)
    stored = Counter(outcome for _, _, outcome in want.values())
    contents = []
    for _ in range(2):
        rows = archive.load_archive(spark, base, target).collect()
        assert len(rows) == len(want) and {(r.segment, r.line_no): (r.gkgrecordid, r.day, r.outcome) for r in rows} == want
        quarantine = archive.io.read_partitions(spark, f"{target}/quarantine", archive.REJECTED)
        contents.append((rows_of_spark(archive.read_archive(spark, target)), rows_of_spark(quarantine)))
    assert contents[0] == contents[1]
    assert len(contents[0][0]) == stored["stored"]
    assert len(contents[0][1]) == stored["short"] + stored["no_id"] + stored["bad_date"]


def test_first_load_of_an_id_wins(spark, folder):
    target = new_work_dir(spark, "archive")
    load = lambda pattern: archive.load_lines(S.read_segment_lines(spark, str(folder), pattern), target)
    assert Counter(r.outcome for r in load("20240102*").collect()) == {"stored": 2, "short": 1}
    (folder / "20230101000000.gkg.csv").write_text(line("b-1", "20230101000000", "Other,1") + "\n")
    outcomes = defaultdict(list)
    for r in load("*").orderBy("segment", "line_no").collect():
        outcomes[r.segment[:8]].append(r.outcome)
    assert outcomes == {"20230101": ["repeated"], "20240101": ["stored", "bad_date"], "20240102": ["stored", "short", "stored"]}
    days = archive.read_archive(spark, target, {"20240101"}).select(F.to_date("date").alias("d"), "gkgrecordid").collect()
    assert sorted((str(r.d), r.gkgrecordid) for r in days) == [("2024-01-01", "a-1"), ("2024-01-01", "b-2")]

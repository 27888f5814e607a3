"""Tests for incremental landing zone ingestion. All responses, keys and failures are synthetic."""

import gzip
import json
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import make_quote_document, values
from tickmart.cli import main
from tickmart.sources import files
from tickmart.sources.tables import AppendTable


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "landing zone"


def write(directory: Path, content: dict | str) -> None:
    directory.mkdir(parents=True)
    (directory / "data.json").write_text(
        content if isinstance(content, str) else json.dumps(content)
    )


def write_landing_file(
    root: Path,
    origin: str,
    collection_id: str,
    content: dict | str,
    day=20250331,
    page_no=1,
) -> None:
    write(
        root
        / f"origin={origin}/day={day}/collection_id={collection_id}/page_no={page_no}",
        content,
    )


def test_retry_after_interruption_does_not_lose_or_duplicate_rows(
    lake, root, sample_dir, monkeypatch
):
    original_append = AppendTable.append

    def interrupt_before_recording_files(table, df):
        if table.name == "taken_files":
            raise InterruptedError
        original_append(table, df)

    write(
        root / "stock_code=000100/collected_date=2025-03-31/collection_id=a",
        make_quote_document("a"),
    )
    command = [
        "pick-up",
        f"--lake={lake.root}",
        f"--data={sample_dir}",
        f"--broker={root}",
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", interrupt_before_recording_files)
        main(command)
    main(command)
    for table in (lake.silver.quotes, lake.silver.manifests, lake.ops.taken_files):
        assert values(table.read(), "collection_id") == ["a"]
    assert values(lake.ops.taken_files.read(), "run_no", "row_count") == [(1, 1)]
    assert values(lake.ops.check_results.history(), "revision") == [1, 1]

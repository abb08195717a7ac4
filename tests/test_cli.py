import pytest

from milepost.cli import main
from milepost.jobs import JOBS
from milepost.sources.snapshots import SnapshotStore
from tests.support import collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_as_cli_options(spark, make_data, tmp_path):
    data_dir = make_data(highways=[(7,)], exits=[(7, 1, None, 0.0, None, None, False)])
    result = tmp_path / "result"
    output = tmp_path / "output"
    main(
        [
            "open_all_exits",
            data_dir,
            "--requests=7",
            f"--output={output}",
            f"--result={result}",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(result)).drop("message")) == [
        (7, 1)
    ]
    assert SnapshotStore(spark, output).read("exits").first().is_exit_open

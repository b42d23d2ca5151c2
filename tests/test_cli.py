from datetime import date

import pytest

from tests.compare import assert_tables_equal
from tickerloom.cli import JOBS, build_parser, main
from tickerloom.plans.weekly import weekly_screen


def test_job_applies_options_and_saves_result(spark, tiny_dir, output_dir):
    options = ["--as-of", "2023-06-02", "--band-pct", "9", "--save", output_dir]
    main(["weekly_screen", tiny_dir, *options])
    expected = weekly_screen(spark, tiny_dir, date(2023, 6, 2), band_pct=9)
    assert_tables_equal(spark.read.parquet(output_dir), expected)


@pytest.mark.parametrize(
    ("job", "option", "text", "complaint"),
    [
        ("nightly_refresh", "--as-of", "tonight", "tonight"),
        ("download_prices", "--policy", '{"speed": 1}', "speed"),
        ("publish_to_database", "--database", "missing.json", "No such file"),
    ],
)
def test_invalid_option_exits_with_error_message(capsys, job, option, text, complaint):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "data", option, text])
    assert complaint in capsys.readouterr().err


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)

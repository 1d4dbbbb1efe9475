"""End-to-end CLI tests of the daily jobs, from input files to the data lake and database."""

import json
import os
from dataclasses import replace
from datetime import date, datetime

import pytest

from reelkeep.cli import FOUND_SOMETHING, main
from reelkeep.schemas import BASICS_SCHEMA, MESSAGES_SCHEMA
from reelkeep.sources.database import new_temp_table
from tests.support import data_files, make_df, collect_tuples

PATHS = {"akas_path": "a", "basics_path": "b", "lake_path": "c"}

# These titles are synthetic test data.
AKAS_TSV = """titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle
tt1\t1\tLe Phare, "la nuit"\tFR\tfr\t\\N\t\\N\t0
tt1\t2\tThe Lamp\t\\N\t\\N\toriginal\t\\N\t1
tt2\t1\tShort One\tUS\t\\N\tdisplay\t\\N\t0
tt3\t1\tNo Such Title\tUS\t\\N\tdisplay\t\\N\t0
"""
BASICS_TSV = """\
tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres
tt1\tmovie\tThe Lamp\tThe Lamp\t0\t2011\t\\N\t97\tDrama
tt2\tshort\tShort One\tShort One\t0\t2012\t\\N\t9\t\\N
"""


@pytest.fixture
def config_path(spark, tmp_path):
    (tmp_path / "akas.tsv").write_text(AKAS_TSV)
    (tmp_path / "basics.tsv").write_text(BASICS_TSV)
    table = new_temp_table(spark, "catalog")
    settings = {
        "akas_path": str(tmp_path / "akas.tsv"),
        "basics_path": str(tmp_path / "basics.tsv"),
        "lake_path": str(tmp_path / "lake"),
        "report_path": str(tmp_path / "report"),
        "database": {"url": table.url, "table": table.table, "connections": 2},
    }
    (tmp_path / "daily.json").write_text(json.dumps(settings))
    return str(tmp_path / "daily.json")


def test_validate_reports_file_with_reordered_columns(config_path, tmp_path, capsys):
    assert main(["validate", config_path]) == 0
    (tmp_path / "akas.tsv").write_text(
        AKAS_TSV.replace("region\tlanguage", "language\tregion")
    )
    assert main(["validate", config_path]) == FOUND_SOMETHING
    assert "akas.tsv" in capsys.readouterr().out


@pytest.mark.parametrize("sink", [[], ["--table", "live_votes"]])
def test_ratings_command_resumes_from_checkpoint(
    spark, config_path, tmp_path, capsys, sink
):
    main(["refresh", config_path])
    feed_path = str(tmp_path / "feed")
    for index, rating in enumerate([4, 9]):
        payload = f"tt1\t{rating}\t2024-04-01T10:00:00\t{index}"
        messages_df = make_df(
            spark, MESSAGES_SCHEMA, [(index, datetime(2024, 4, 1), payload)]
        )
        messages_df.write.parquet(feed_path, "append")
        main(["ratings", config_path, feed_path, str(tmp_path / "ratings"), *sink])
    assert "|1|tt1|TheLamp|2|6.5|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("sink", [[], ["--table", "published_ratings"]])
def test_late_arriving_file_does_not_overwrite_newer_ratings(
    config_path, tmp_path, capsys, sink
):
    main(["refresh", config_path])
    (tmp_path / "feed").mkdir()
    for hour, rating, expected_rating in [
        (1, 6.1, 6.1),
        (3, 7.4, 7.4),
        (2, 9.9, 7.4),
        (4, "\\N", 7.4),
    ]:
        file = tmp_path / "feed" / f"ratings-{hour}.tsv"
        file.write_text(
            f"tconst\taverageRating\tnumVotes\ntt1\t{rating}\t20\ntt3\t9.0\t5\n"
        )
        os.utime(file, (0, 1_700_000_000 + 3600 * hour))
        main(
            [
                "published",
                config_path,
                str(tmp_path / "feed"),
                str(tmp_path / "ratings"),
                *sink,
            ]
        )
        output = capsys.readouterr().out.replace(" ", "")
        assert (
            f"|1|tt1|TheLamp|2011|{expected_rating}|20|" in output
            and "tt3" not in output
        )

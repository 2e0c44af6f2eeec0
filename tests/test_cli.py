from tests.builders import DAY_1, DAY_2, catalog, data_files, staged, values
from tests.comparison import assert_same_rows
from wattvault.cli import main
from wattvault.model.loads import Load
from wattvault.model.schemas import ANALOG, DISCRETE
from wattvault.sources.archive import Archive
from wattvault.sources.database import embedded_database
from wattvault.sources.staging import StagingArea


def test_stage_archive_and_cleanup_end_to_end(spark, small_plant, root):
    staging_args = ["--staging", f"{root}/staging"]
    archive_args = ["--archive", f"{root}/archive"]
    stage_command = [
        "stage",
        "--data",
        small_plant,
        *staging_args,
        "--subsystems",
        "85",
        "--day",
    ]
    interval_args = [
        "--interval-start",
        "2025-10-27T05:00+03:00",
        "--result",
        f"{root}/report",
    ]
    commands = [
        [*stage_command, str(DAY_1)],
        [*stage_command, str(DAY_2)],
        ["archive", *staging_args, *archive_args, *interval_args],
        ["backfill", *staging_args, *archive_args, "--since", str(DAY_1)],
        ["deduplicate", *archive_args],
        ["repair-clock", *archive_args],
        ["release", *archive_args],
        ["compact", *archive_args, "--day", str(DAY_1)],
        [
            "clean-up",
            *staging_args,
            *archive_args,
            "--window",
            "2025-10-01",
            "2026-01-01",
        ],
        [
            "expire",
            *archive_args,
            "--cold",
            f"{root}/cold",
            "--before",
            "2025-10-26T12:00",
        ],
    ]
    assert [main(command, spark) for command in commands] == [0] * len(commands)

    report_df = spark.read.parquet(f"{root}/report").select("sub_sys", "status")
    assert_same_rows(
        report_df, [(10, "waiting"), (16, "waiting"), (80, "waiting"), (85, "loaded")]
    )
    assert Archive(spark, archive_args[1], DISCRETE).loads() == {
        Load(85, DAY_1),
        Load(85, DAY_2),
    }
    assert Archive(spark, f"{root}/cold", DISCRETE).loads() == {Load(85, DAY_1)}
    staging_area = StagingArea(spark, staging_args[1], DISCRETE)
    assert staging_area.staged_loads() == set() and data_files(staging_area.events.path)


def test_daily_run_reads_catalog_from_database(spark, root, configure):
    path_args = ["--staging", f"{root}/staging", "--archive", f"{root}/archive"]
    with embedded_database(spark) as database:
        database.write(
            catalog(spark, {"signal_indx": 7, "sub_sys": 85}), "signals", "replace"
        )
        configure("spark.wattvault.jdbc.plant.url", database.options["url"])
        catalog_args = ["--catalog-profile", "plant", "--catalog-table", "app.signals"]
        main(["run-day", *catalog_args, *path_args, "--day", str(DAY_1)], spark)
        second_archive_args = [*path_args[:-1], f"{root}/second", "--day", str(DAY_1)]
        main(
            ["archive-via-database", "--profile", "plant", *second_archive_args], spark
        )
    for archive_path in (path_args[-1], f"{root}/second"):
        assert (
            values(Archive(spark, archive_path, DISCRETE).read(), "num_sign")
            == [7] * 24
        )


def test_catch_up_stages_loads_missing_from_log(spark, empty_plant, root):
    date_range_args = ["--since", str(DAY_1), "--day", str(DAY_1)]
    main(
        ["catch-up", "--data", empty_plant, "--staging", root, *date_range_args], spark
    )
    assert StagingArea(spark, root, ANALOG).staged_loads() == {
        Load(10, DAY_1),
        Load(80, DAY_1),
    }


def test_strict_archive_rejects_day_with_rows_outside_window(spark, root):
    StagingArea(spark, f"{root}/staging", ANALOG).publish(
        staged(spark, [{}, {"time": 5}])
    )
    path_args = ["--staging", f"{root}/staging", "--archive", f"{root}/archive"]
    window_args = ["--interval-start", str(DAY_1), "--window", str(DAY_1), str(DAY_2)]
    assert main(["archive", *path_args, *window_args, "--strict"], spark) == 1
    assert Archive(spark, path_args[-1], ANALOG).loads() == set()


def test_named_queries_are_listed_and_run(spark, small_plant, root, capsys):
    main(["list"])
    assert "load_counts" in capsys.readouterr().out
    main(["query", "load_counts", "--data", small_plant, "--output", root], spark)
    assert set(values(spark.read.parquet(f"{root}/load_counts"), "kind")) == {
        "event",
        "state",
    }

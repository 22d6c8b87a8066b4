"""End-to-end tests that run the jobs through the CLI on real text files."""

from ast import literal_eval
from collections import defaultdict

import pytest

from tastemesh.cli import main
from tastemesh.plans.index import load_expected_sql
from tests import odd_tables
from tests.support import assert_same_rows, connect_duckdb, collect_tuples


@pytest.fixture(scope="module")
def text_files(tmp_path_factory):
    """Write each edge-case line table to a directory of text files whose names sort in line order."""
    table_dirs = {}
    for table, rows in odd_tables.build_tables().items():
        if table.endswith("_lines"):
            files = defaultdict(str)
            for _, name, text, *_ in rows:
                files[name] += text + "\n"
            table_dir = tmp_path_factory.mktemp(table)
            for i, content in enumerate(files.values()):
                (table_dir / f"{i}.csv").write_text(content, encoding="utf-8")
            table_dirs[table] = str(table_dir)
    return table_dirs


@pytest.fixture
def expected(odd_dir):
    def fetch_expected_rows(name, columns="*"):
        return (
            connect_duckdb(odd_dir)
            .sql(f"SELECT {columns} FROM ({load_expected_sql(name)})")
            .fetchall()
        )

    return fetch_expected_rows


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def parse_numeric_fields(fields):
    return (int(fields[0]), int(fields[1]), *map(float, fields[2:]))


def read_output_tuples(output_dir):
    lines = read_output_lines(output_dir)
    assert all(line.startswith("(") and line.endswith(")") for line in lines)
    return [parse_numeric_fields(line[1:-1].split(",")) for line in lines]


def test_recommend_writes_top_recipes_per_user_in_rank_order(
    spark, text_files, expected, tmp_path
):
    main(
        ["recommend", text_files["interaction_lines"], "1,404", str(tmp_path / "out")],
        spark,
    )
    top_recipes = [
        (user, recipe, prediction)
        for user, _, recipe, prediction in sorted(expected("recommend_job"))
        if user == 1
    ]
    assert len(top_recipes) == 5
    assert read_output_tuples(tmp_path / "out") == [
        pytest.approx(row) for row in top_recipes
    ]


def test_predict_candidates_accepts_user_table(
    spark, text_files, odd_dir, expected, tmp_path
):
    users_path = f"{odd_dir}/target_users.parquet"
    main(
        [
            "predict-candidates",
            text_files["indexed_lines"],
            "20",
            "4",
            users_path,
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert_same_rows(
        read_output_tuples(tmp_path / "out"), expected("lsh_prediction_job")
    )


def test_shifted_export(spark, text_files, expected, tmp_path):
    main(["export-shifted", text_files["indexed_lines"], str(tmp_path / "out")], spark)
    actual = sorted(read_output_tuples(tmp_path / "out"))
    assert actual == sorted(expected("export_shifted_ratings_job", "* EXCLUDE line_id"))


def test_centred_export_is_tab_separated(spark, text_files, expected, tmp_path):
    main(
        ["export-centred", text_files["interaction_lines"], str(tmp_path / "out")],
        spark,
    )
    actual = sorted(
        parse_numeric_fields(line.split("\t"))
        for line in read_output_lines(tmp_path / "out")
    )
    assert_same_rows(
        actual, sorted(expected("export_centred_ratings_job", "* EXCLUDE line_id"))
    )


def test_evaluate_rescaled_writes_errors_and_prints_rmse(
    spark, text_files, expected, tmp_path, capsys
):
    main(
        [
            "evaluate-rescaled",
            text_files["interaction_lines"],
            str(tmp_path / "out"),
            "--show",
            "0",
        ],
        spark,
    )
    assert_same_rows(
        read_output_tuples(tmp_path / "out"), expected("rescaled_error_job")
    )
    ((rmse,),) = expected("rescaled_error_job", "sqrt(avg(squared_error))")
    assert float(capsys.readouterr().out.removeprefix("rmse: ")) == pytest.approx(rmse)


def test_evaluate_nutrition_reads_rating_and_recipe_files(
    spark, text_files, expected, tmp_path
):
    output_path = str(tmp_path / "saved")
    main(
        [
            "evaluate-nutrition",
            text_files["indexed_lines"],
            text_files["recipe_lines"],
            "--save",
            output_path,
        ],
        spark,
    )
    assert_same_rows(
        collect_tuples(spark.read.parquet(output_path)),
        expected("nutrition_profile_evaluation_job"),
    )


@pytest.mark.parametrize(
    "command, query",
    [
        (["evaluate-ratings"], "rating_profile_evaluation_job"),
        (["evaluate-dates"], "date_profile_evaluation_job"),
        (["evaluate-candidates", "20", "1"], "lsh_evaluation_job"),
    ],
)
def test_user_filter_returns_matching_subset_of_full_evaluation(
    spark, text_files, expected, tmp_path, command, query
):
    main(
        [
            command[0],
            text_files["indexed_lines"],
            *command[1:],
            "--users",
            "5,7",
            "--save",
            f"{tmp_path}/rows",
        ],
        spark,
    )
    expected_rows = [row for row in expected(query) if row[0] in (5, 7)]
    assert_same_rows(
        collect_tuples(spark.read.parquet(f"{tmp_path}/rows")), expected_rows
    )


def test_lsh_with_one_plane_per_band_matches_exact_result(
    spark, text_files, expected, tmp_path
):
    main(
        [
            "evaluate-candidates",
            text_files["indexed_lines"],
            "40",
            "40",
            "--save",
            f"{tmp_path}/rows",
        ],
        spark,
    )
    exact = expected("rating_profile_evaluation_job", "* EXCLUDE n_unrated")
    assert_same_rows(collect_tuples(spark.read.parquet(f"{tmp_path}/rows")), exact)


def test_evaluate_candidates_prints_candidate_pair_count(spark, tmp_path, capsys):
    (tmp_path / "ratings.csv").write_text(
        "".join(f"1,{recipe},2020-01-01,4.0,0,{recipe}\n" for recipe in range(4))
    )
    main(["evaluate-candidates", str(tmp_path / "ratings.csv"), "8", "1"], spark)
    assert "candidate_pairs: 6" in capsys.readouterr().out


def test_evaluation_with_user_filter_prints_recipes_to_predict(spark, tmp_path, capsys):
    (tmp_path / "ratings.csv").write_text(
        "".join(
            f"{recipe // 3},{recipe},2020-01-01,4.0,0,{recipe}\n" for recipe in range(4)
        )
    )
    main(["evaluate-dates", str(tmp_path / "ratings.csv"), "--users", "1,404"], spark)
    assert "recipes_to_predict: 7" in capsys.readouterr().out


def test_query_prints_job_metrics(spark, odd_dir, capsys):
    main(["query", "lsh_evaluation_job", odd_dir, "--show", "0"], spark)
    assert "candidate_pairs: " in capsys.readouterr().err


def test_similarities_and_k_option_match_hand_computed_values(spark, tmp_path):
    """For users 1, 2 and 9, recipes 10, 11 and 12 have mean-centred vectors (2, -2, 0), (1, -1, 0) and (2, 0, -2)."""
    ratings = [
        (1, 10, 5),
        (2, 10, 1),
        (1, 11, 5),
        (2, 11, 3),
        (9, 11, 4),
        (1, 12, 5),
        (9, 12, 1),
    ]
    ratings_path = tmp_path / "ratings.csv"
    ratings_path.write_text(
        "".join(
            f"{user},{recipe},2020-01-01,{rating},\n"
            for user, recipe, rating in ratings
        )
    )
    main(["export-similarities", str(ratings_path), str(tmp_path / "pairs")], spark)
    actual = dict(map(literal_eval, read_output_lines(tmp_path / "pairs")))
    assert actual == pytest.approx(
        {(10, 11): 4 / 4.000001, (10, 12): 4 / 8.000001, (11, 12): 2 / 4.000001},
        rel=1e-12,
    )
    for k, prediction in {"1": 4.0, "2": 3.0}.items():
        main(["recommend", str(ratings_path), "9", str(tmp_path / k), "--k", k], spark)
        assert read_output_tuples(tmp_path / k) == [pytest.approx((9, 10, prediction))]


def test_ingredients_job_reads_prepare_ingredients_output(spark, text_files, tmp_path):
    main(["prepare-ingredients", text_files["recipe_lines"], str(tmp_path)], spark)
    assert set(read_output_lines(tmp_path / "recipes")) == {
        "recipe_id,ingredient_ids",
        '60,"[2, 3, 4]"',
        '61,"[0, 1, 4, 5]"',
        "62,[4]",
    }
    assert ("épice", 5) in collect_tuples(
        spark.read.parquet(str(tmp_path / "ingredients"))
    )
    main(
        ["ingredients", str(tmp_path / "recipes"), "--save", str(tmp_path / "saved")],
        spark,
    )
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path / "saved")))) == [
        (str(ingredient_id), 6) for ingredient_id in range(6)
    ]


def test_ingest_loads_new_files_and_keeps_latest_rating(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    main(["ingest-ratings", str(input_dir), f"{tmp_path}/table"], spark)
    for name, text in {
        "z.csv": "user_id\n1,1,x,1\n1,2,x,2\n1,2,x,3\n",
        "a.csv": "1,1,x,5\n1,2,x,bad\n",
    }.items():
        (input_dir / name).write_text(text)
        main(
            [
                "ingest-ratings",
                str(input_dir),
                f"{tmp_path}/table",
                "--save",
                f"{tmp_path}/after-{name}",
            ],
            spark,
        )
    rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/after-a.csv"), "user_id", "recipe_id", "rating"
    )
    assert sorted(rows) == [(1, 1, 5.0), (1, 2, 3.0)]


def test_ingredient_column_is_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "recipes.csv").write_text(
        'note,ingredient_ids,id\n"a ""b"", c","[12, 7]",1\nx,,2\ny,"[7, 301]",3\n'
    )
    main(
        [
            "ingredients",
            str(tmp_path / "recipes.csv"),
            "--save",
            str(tmp_path / "saved"),
        ],
        spark,
    )
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path / "saved")))) == [
        ("12", 3),
        ("301", 3),
        ("7", 3),
    ]


def test_query_writes_to_output_path(spark, odd_dir, expected, tmp_path):
    main(
        ["query", "current_ratings", odd_dir, "--output", str(tmp_path / "out")], spark
    )
    assert_same_rows(
        collect_tuples(spark.read.parquet(str(tmp_path / "out"))),
        expected("current_ratings"),
    )


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["query", "nothing", "data"], "unknown query"),
        (["query", "cosine_raw", "data", "--output", "out"], "writes nothing"),
        (["recommend", "ratings", "everyone", "out"], "neither a list of user ids"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments, spark)

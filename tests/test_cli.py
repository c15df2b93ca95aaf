import json

import pytest

from signalmill import cli
from signalmill.models.text import training_report_path
from signalmill.plans.posts import sentiment


@pytest.fixture
def run(spark, store, capsys):
    """Run a CLI command against the test store and return its captured stdout."""

    def run_command(command_line: str) -> str:
        cli.run(
            spark,
            cli.build_parser().parse_args(
                [*command_line.split(), "--store", store.root.path]
            ),
        )
        return capsys.readouterr().out

    return run_command


def test_cli_options_are_passed_as_job_arguments(run, data_dir):
    initial_result = json.loads(
        run(f"churn update-labels --crm {data_dir} --as-of 2026-01-01")
    )
    later_result = json.loads(
        run(f"churn update-labels --crm {data_dir} --as-of 2030-01-01T12:00")
    )
    assert initial_result > 0 and later_result > 0


def test_results_are_printed_or_written_to_parquet(spark, run, data_dir, tmp_path):
    assert "company_name" in run(f"crm newest-accounts --crm {data_dir}")
    run(
        f"crm newest-accounts --crm {data_dir} --limit 2 --offset 1 --output {tmp_path}/page"
    )
    assert spark.read.parquet(f"{tmp_path}/page").count() == 2


def test_sequential_commands_share_store(run, store, data_dir, tmp_path):
    # Generate synthetic posts.
    lines = [
        f"{n},1,games,{'Good,lovely game' if n % 2 else 'Bad,awful game'} {n}"
        for n in range(40)
    ]
    (tmp_path / "posts.csv").write_text(
        "\n".join(["id,user,topic,sentiment,text", *lines])
    )
    lexicon_arg = f"--lexicon {data_dir}/lexicon.parquet"

    run(f"posts load-posts --csv-path {tmp_path}/posts.csv")
    run(f"posts process-new-posts {lexicon_arg}")
    run(
        f"posts train-sentiment-models {lexicon_arg} --models naive_bayes --tune --test-share 0.25 --no-evaluate"
    )

    report = store.load_json(training_report_path(sentiment.TASK_NAME))
    assert (report["best_model"], report["model_settings"], report["test_rows"]) == (
        "naive_bayes",
        {"alpha": 0.1},
        10,
    )
    assert (
        report["comparison"][0]["accuracy"]
        == report["comparison"][0]["cv_f1_mean"]
        == 1
    )
    assert "Good" in run("posts sentiment-distribution --posts store:posts/posts")


def test_missing_required_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["streams", "stream-posts"])
    assert "--folder" in capsys.readouterr().err

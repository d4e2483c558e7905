from __future__ import annotations

from decimal import Decimal

import pytest

from mailwright import catalog, cli
from mailwright.rules import CreditRules, TieredRules, Upgrade
from tests.support import at


def parse(*args):
    return vars(cli.build_parser().parse_args([*args, "--data", "somewhere"]))


def test_flags_are_typed_and_omitted_when_unset():
    options = parse(
        "purchase_propensity_model", "--learn-from", "A", "B", "--no-retrain"
    )
    assert (options["learn_from"], options["retrain"]) == (["A", "B"], False)
    assert "campaign" not in options
    assert parse("period_credit", "--as-of", "2025-01-02T03:04")["as_of"] == at(
        "2025-01-02 03:04"
    )


def test_rules_file_overrides_only_specified_fields(tmp_path):
    (tmp_path / "rules.toml").write_text("""
        feedback_campaigns = ["A"]
        [credit]
        suppress_from = 99.95
        upgrades = [{ outcome = "up", treatments = ["t"], min_credit = 5, offer = "o" }]
        """)
    credit_rules = CreditRules(
        suppress_from=Decimal("99.95"), upgrades=(Upgrade("up", ("t",), 5, "o"),)
    )
    options = parse("tiered_campaign_build", "--rules", str(tmp_path / "rules.toml"))
    assert options["rules"] == TieredRules(
        feedback_campaigns=("A",), credit=credit_rules
    )


@pytest.mark.parametrize(
    "line", ["no_such_field = 1", "entry_offer = 2", 'feedback_campaigns = "A"']
)
def test_invalid_rules_file_reports_error(tmp_path, capsys, line):
    (tmp_path / "rules.toml").write_text(line)
    with pytest.raises(SystemExit):
        parse("tiered_campaign_build", "--rules", str(tmp_path / "rules.toml"))
    assert "rules.toml: " in capsys.readouterr().err


def test_runs_job_and_saves_result(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "audience_preview",
            "--data",
            tiny_dir,
            "--size",
            "3",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_readme_lists_every_job(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in catalog.discover_jobs() if f"`{name}`" not in readme] == []

"""Tests for the CLI that runs the built-in queries."""

from pathlib import Path

from paygrain import catalogue, cli


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalogue.queries())


def test_query_guide_documents_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in catalogue.queries() if f"| `{name}` |" not in guide] == []

from pathlib import Path

from histolake.plans.catalogue import discover_queries


def test_queries_md_matches_query_docstrings():
    text = (Path(__file__).parents[2] / "QUERIES.md").read_text(encoding="utf-8")
    documented = {line for line in text.splitlines() if line.startswith("- ")}
    queries = discover_queries().items()
    assert documented == {
        f"- `{name}`: {query.__doc__.splitlines()[0]}" for name, query in queries
    }

from pathlib import Path

from reelmark.commands import COMMANDS
from reelmark.queries.registry import QUERIES

ROOT = Path(__file__).parents[1]


def test_docs_list_every_query():
    text = (ROOT / "docs/queries.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in text] == []


def test_readme_lists_every_command():
    text = (ROOT / "README.md").read_text(encoding="utf-8").replace("-", "_")
    assert [
        command for command in COMMANDS if f"`{command.__name__}`" not in text
    ] == []

"""Load steward-defined data quality rules from a TOML file."""

import tomllib
from pathlib import Path

from partledger.operators.quality.rules import InvalidRuleError, SqlRule


def load_rules(path: str | Path) -> tuple[SqlRule, ...]:
    """Load SQL rules from a TOML file. See ``steward_rules.toml`` in this package for the format."""
    entries = tomllib.loads(Path(path).read_text(encoding="utf-8")).get("rule", [])
    try:
        return tuple(SqlRule(**entry) for entry in entries)
    except TypeError as error:
        raise InvalidRuleError(
            f"{path}: a rule has missing or unknown fields ({error})"
        ) from error


STEWARD_RULES = load_rules(Path(__file__).with_suffix(".toml"))

"""Composing reference SQL from named parts.

Reference SQL states what a query returns in plain SQL over the landed
tables, for tests that compare a Spark job with an independent engine.
"""

from __future__ import annotations


def with_parts(parts: dict[str, str], body: str) -> str:
    """``WITH name AS (part), ... body``; a part may use the parts named before it."""
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in parts.items())
    return f"WITH {ctes}\n{body.strip()}\n"

"""DuckDB SQL stating what some jobs return, used to check them in tests.

Each file is named after the job it describes and reads the input tables as views of the same
names. Files starting with ``_`` are shared common table expressions; a line
``-- include: <name>`` is replaced by that file.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[: -len(".sql")]] = _read(name[: -len(".sql")])
    return out


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        lines = f.read().splitlines()
    out = []
    for line in lines:
        if line.startswith("-- include: "):
            out.append(_read(line[len("-- include: "):].strip()).rstrip())
        else:
            out.append(line)
    return "\n".join(out) + "\n"

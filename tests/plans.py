"""What a physical plan does with the results of its steps."""

from __future__ import annotations

import re


def sent_to_every_task(df) -> str:
    """The steps whose result Spark would send through the driver to every task."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [re.search(r"\w|$", line).start() for line in lines]
    sent = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            sent += lines[i + 1:end]
    return "\n".join(sent)

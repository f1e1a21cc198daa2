"""The manual of jobs and streams, as Markdown made from their docstrings and signatures."""

import inspect
from collections.abc import Callable

from salesflow.jobs import JOBS, JOBS_BY_CATEGORY
from salesflow.streaming.catalog import STREAMS

_INTRODUCTION = """\
# Jobs and streams

This file is the output of `python -m salesflow describe`. The README shows how to start a job or a
stream. Settings are given as `--set NAME=VALUE`."""


def summary(job: Callable) -> str:
    """Return the line that says what a job or stream does."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def section(name: str) -> str:
    """Return the manual's section on one job or stream."""
    job, inputs = STREAMS[name] if name in STREAMS else (JOBS[name], ())
    _session, _folder, *settings = inspect.signature(job).parameters.values()
    facts = {
        "Code": [f"{job.__module__}.{job.__name__}"],
        "Inputs": [source.upper() for source in inputs],
        "Settings": [setting.replace(annotation=setting.empty) for setting in settings],
    }
    bullets = (
        f"- {label}: {', '.join(f'`{value}`' for value in values)}"
        for label, values in facts.items()
        if values
    )
    return "\n\n".join(
        [f"### {name}", inspect.getdoc(job).replace("``", "`"), "\n".join(bullets)]
    )


def render_manual() -> str:
    """Return the sections on all jobs, by subject, and then on all streams."""
    chapters = {
        subject: [job.__name__ for job in jobs]
        for subject, jobs in JOBS_BY_CATEGORY.items()
    }
    parts = [_INTRODUCTION]
    for title, names in (chapters | {"Live streams": STREAMS}).items():
        parts += [f"## {title}", *map(section, names)]
    return "\n\n".join(parts)

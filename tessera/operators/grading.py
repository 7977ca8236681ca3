"""Running registered Python functions over test cases, as a batch operator.

Each case names a function and carries its arguments as JSON array text.  The
functions are plain Python callables registered by name; they run inside Arrow
batches on the executors (``mapInPandas``), and their outcome is captured as data
(output text, error kind, error message) that the verdict rules then grade.
"""

from __future__ import annotations

import json
import signal
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCRIPT_ERROR = "ScriptException"
MISSING_FUNCTION = "NoSuchMethodException"


class _TimeIsUp(BaseException):
    """Not an ``Exception``, which tested functions may catch themselves."""


@contextmanager
def _time_limit(seconds: float | None) -> Iterator[None]:
    """Interrupt the Python code inside after so many seconds, and again if it goes on regardless."""
    if seconds is None:
        yield
        return
    running = True

    def stop(signum, frame):
        if running:
            raise _TimeIsUp
    before = signal.signal(signal.SIGALRM, stop)
    signal.setitimer(signal.ITIMER_REAL, seconds, seconds)
    try:
        yield
    finally:
        running = False
        signal.setitimer(signal.ITIMER_REAL, 0)
        signal.signal(signal.SIGALRM, before)


def _as_text(result) -> str:
    text = json.dumps(result) if isinstance(result, bool) else str(result)
    return text.encode("utf-8", "replace").decode()


def _run_one(functions: dict[str, Callable], name, params, seconds: float | None) -> tuple[str | None, str | None, str | None]:
    fn = functions.get(name)
    if fn is None:
        return None, MISSING_FUNCTION, f"no function named {name}"
    if params is None:
        return None, SCRIPT_ERROR, "arguments are missing"
    try:
        args = json.loads(params)
        if not isinstance(args, list):
            raise TypeError("arguments are not a list")
        with _time_limit(seconds):
            result = fn(*args)
            if result is None:
                return None, SCRIPT_ERROR, "the function returned nothing"
            return _as_text(result), None, None
    except _TimeIsUp:
        return None, SCRIPT_ERROR, f"stopped after {seconds:g} seconds"
    except Exception as exc:
        return None, SCRIPT_ERROR, f"{type(exc).__name__}: {exc}"


def evaluate_cases(cases: DataFrame, functions: dict[str, Callable], name_col: str = "function_name",
                   params_col: str = "params", time_limit: float | None = None) -> DataFrame:
    """Add ``output``, ``error_kind`` and ``error_message`` by calling each case's function.

    A name with no registered function gives a missing-function error; an
    exception, missing arguments or a None result give a script error.  Results
    are converted with ``str()``, booleans to 'true' and 'false'.  A function that is still
    running after ``time_limit`` seconds is stopped, which is a script error too, and the cases after it run; only a
    single call into compiled code cannot be interrupted.  The input keeps its partitioning; repartition
    it first to spread many cases of one package over several tasks.
    """
    out_schema = T.StructType(list(cases.schema.fields) + [
        T.StructField(c, T.StringType()) for c in ("output", "error_kind", "error_message")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sys.set_int_max_str_digits(0)  # whole numbers of any length are read and returned
        for pdf in batches:
            outcome = [_run_one(functions, n, p, time_limit) for n, p in zip(pdf[name_col], pdf[params_col])]
            pdf = pdf.copy()
            pdf["output"] = [o[0] for o in outcome]
            pdf["error_kind"] = [o[1] for o in outcome]
            pdf["error_message"] = [o[2] for o in outcome]
            yield pdf

    return cases.mapInPandas(run, out_schema)

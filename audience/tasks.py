"""The two imputation tasks and their feature layouts.

One specification replaces two near-identical preparation routines: the gender
task predicts gender from age and ten indicator blocks; the age task predicts age
from a gender block and the same ten blocks.

Feature layout (0-based slots):

* gender task: ``[1, age, viewtime bins (24), education, weekday, occupation,
  income, genre1, genre2, genre3, program_type, region]``
* age task: ``[1, gender levels, viewtime bins (24), education, ..., region]``

Text blocks keep the stored spelling exactly (" 3", "03" and "3" are separate
levels) and treat NULL and empty text as one blank level; weekday, genre and
gender levels are numbers and sort numerically.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from audience.functions.rules import age_task_reason, gender_task_reason

TEXT = "text"
NUMBER = "number"


@dataclass(frozen=True)
class Block:
    """A categorical feature block: one indicator slot per level seen in training."""

    name: str
    kind: str

    def key(self) -> Column:
        """The level key of a prepared row: exact text with blank as '', or a number."""
        if self.kind == TEXT:
            return F.coalesce(F.col(self.name), F.lit(""))
        return F.col(self.name).cast("bigint")


# Indicator blocks shared by both tasks, in layout order after the viewing-time bins.
FEATURE_BLOCKS = (
    Block("education", TEXT),
    Block("weekday", NUMBER),
    Block("occupation", TEXT),
    Block("income", TEXT),
    Block("genre1", NUMBER),
    Block("genre2", NUMBER),
    Block("genre3", NUMBER),
    Block("program_type", TEXT),
    Block("region", TEXT),
)

GENDER_BLOCK = Block("gender", NUMBER)


@dataclass(frozen=True)
class Task:
    """What a task predicts, which rows it accepts and how its vectors are laid out."""

    name: str
    target: str
    reason: Callable[[], Column]
    label: Callable[[], Column]
    value_columns: tuple[str, ...]
    leading_blocks: tuple[Block, ...]

    @property
    def blocks(self) -> tuple[Block, ...]:
        return self.leading_blocks + FEATURE_BLOCKS


GENDER_TASK = Task(
    name="gender",
    target="gender",
    reason=gender_task_reason,
    label=lambda: (F.col("gender") - 1).cast("double"),
    value_columns=("age",),
    leading_blocks=(),
)

AGE_TASK = Task(
    name="age",
    target="age",
    reason=age_task_reason,
    label=lambda: F.col("age").cast("double"),
    value_columns=(),
    leading_blocks=(GENDER_BLOCK,),
)

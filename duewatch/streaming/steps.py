"""Persistent log of a stream's processing steps and their event-time progress."""

from bisect import bisect_left
from collections import deque
from math import inf
from typing import NamedTuple

from duewatch.folders import Folder


class Step(NamedTuple):
    """A micro-batch (even numbers) or the closing flush that follows one (odd numbers).

    `due` is the step's global watermark: every company's results up to that time are due. `newest`
    is the maximum event time seen so far, and `frontier` is an upper bound on the event time of
    published results; neither ever decreases. `leader` is the company bucket that holds the
    micro-batch's maximum event time, `leader_time`.
    """

    number: int
    due: int
    newest: int
    frontier: int
    leader: int
    leader_time: int

    @property
    def is_closing(self) -> bool:
        """Whether this is a closing step, which has no input micro-batch."""
        return self.number % 2 == 1


class StepLog:
    """Stores each step in the name of an empty directory, so that the write is atomic.

    Only the `recent` steps are cached in memory. All steps are stored in pages, and the rare lookup
    of an older step binary-searches those pages, so a stream never lists or loads its full history.
    """

    def __init__(self, folder: Folder, steps_per_page: int = 1024):
        self._folder = folder
        self._steps_per_page = steps_per_page
        recent_steps = (
            step for page in self._pages()[-2:] for step in self._steps_on(page)
        )
        self.recent = deque(recent_steps, steps_per_page)

    def append(self, step: Step) -> None:
        """Record the next step."""
        page_dir = self._folder / str(step.number // self._steps_per_page)
        (page_dir / "_".join(map(str, step))).create()
        self.recent.append(step)

    def first_reaching(self, event_time: float) -> float:
        """Return the number of the first step whose frontier is at least `event_time`, or `inf`.

        No earlier step has archived or published anything at or after that time.
        """
        steps = self.recent
        if steps and steps[0].number > 0 and steps[0].frontier >= event_time:
            pages = self._pages()
            steps = self._steps_on(
                pages[bisect_left(pages, event_time, key=self._frontier_of)]
            )
        return next((step.number for step in steps if step.frontier >= event_time), inf)

    def _pages(self) -> list[int]:
        return sorted(map(int, self._folder.names()))

    def _steps_on(self, page: int) -> list[Step]:
        names = (self._folder / str(page)).names()
        return sorted(Step(*map(int, name.split("_"))) for name in names)

    def _frontier_of(self, page: int) -> float:
        return max((step.frontier for step in self._steps_on(page)), default=inf)

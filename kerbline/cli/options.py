"""Shared CLI option groups and helpers for parsing their values."""

import dataclasses
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta
from typing import Any

from kerbline.city import NEW_YORK, City
from kerbline.functions.grid import Grid
from kerbline.operators.windows import SLIDING_QUARTER_HOUR, WindowConfig
from kerbline.plans.popularity.places import POPULARITY_THRESHOLD

Options = Callable[[ArgumentParser], object]
_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


class CommandRegistry:
    """A decorator that registers command handlers with their option groups."""

    def __init__(self) -> None:
        self.registered: list[tuple[Callable, tuple[Options, ...]]] = []

    def __call__(self, *option_groups: Options) -> Callable[[Callable], Callable]:
        def register(handler: Callable) -> Callable:
            self.registered.append((handler, option_groups))
            return handler

        return register


def option(name: str, help_text: str, **kwargs: Any) -> Options:
    """Build a single-option group. The option is required unless it has a default or an action."""
    if name.startswith("--") and not kwargs.keys() & {"default", "action"}:
        kwargs["required"] = True
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def duration(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+)(ms|s|m|h|d)", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not a duration such as 60s, 15m or 1h")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def named_cell(text: str) -> tuple[str, int]:
    name, _, cell = text.rpartition("=")
    if not name or not cell.isdecimal():
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=CELL")
    return name, int(cell)


def city_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("city (New York and JFK by default)")
    group.add_argument(
        "--time-zone", default=NEW_YORK.time_zone, help="zone of local hours"
    )
    group.add_argument(
        "--terminals",
        nargs="+",
        type=named_cell,
        metavar="NAME=CELL",
        help="airport terminals",
    )
    group.add_argument(
        "--grid",
        nargs=6,
        type=float,
        metavar=("WEST", "EAST", "SOUTH", "NORTH", "WIDTH", "HEIGHT"),
        help="the city's box and the size of a cell, in degrees",
    )


def city_from_args(args: Namespace) -> City:
    return dataclasses.replace(
        NEW_YORK,
        grid=Grid(*args.grid) if args.grid else NEW_YORK.grid,
        time_zone=args.time_zone,
        terminals=dict(args.terminals or NEW_YORK.terminals),
    )


def window_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window",
        type=duration,
        default=SLIDING_QUARTER_HOUR.size,
        help="window length (15m)",
    )
    parser.add_argument(
        "--slide",
        type=duration,
        default=SLIDING_QUARTER_HOUR.slide,
        help="time between them (5m)",
    )


def popularity_options(parser: ArgumentParser) -> None:
    window_options(parser)
    parser.add_argument(
        "--threshold",
        type=int,
        default=POPULARITY_THRESHOLD,
        help="least popular count (%(default)s)",
    )


def windows_from_args(args: Namespace) -> WindowConfig:
    return WindowConfig(args.window, args.slide)


def delay_option(default: timedelta) -> Options:
    help_text = f"how long to wait for events that are out of order ({default.total_seconds():g}s)"
    return option("--delay", help_text, type=duration, default=default)

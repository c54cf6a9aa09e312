"""Helpers for declaring CLI subcommands and their options."""

import argparse
from collections.abc import Callable

Option = tuple[str, dict]


def option(
    flag: str, help_text: str, default: object = ..., **kwargs: object
) -> Option:
    """Build an argparse option, inferring its type from ``default``.

    The option is required if no default is given, and a boolean flag if the default is False.
    """
    if default is ...:
        kwargs["required"] = True
    elif default is False:
        kwargs["action"] = "store_true"
    elif isinstance(default, tuple):
        kwargs |= {"default": default, "nargs": "+"}
        help_text += " (default: %(default)s)"
    elif default is not None:
        kwargs |= {"default": default, "type": type(default)}
        help_text += " (default: %(default)s)"
    return flag, {"help": help_text, **kwargs}


OUTPUT_OPTION = option("--output", "folder that the job writes to")
BATCH_OPTION = option(
    "--batch", "name of this load; running it again under that name adds nothing"
)
RESTART_OPTION = option(
    "--restart", "shared folder in which the job keeps its position"
)


def interval(default: str) -> Option:
    """Build the option that sets a streaming job's trigger interval."""
    help_text = (
        "time between micro-batches, or 'backlog' to process what is there and stop"
    )
    return option("--interval", help_text, default)


class CommandGroup:
    """Decorator that registers functions as subcommands, using their docstrings as help text."""

    def __init__(self):
        self._jobs: list[tuple[Callable, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Callable], Callable]:
        def register(func: Callable) -> Callable:
            self._jobs.append((func, options))
            return func

        return register

    def add_to(self, subparsers: argparse.Action) -> None:
        """Add a subcommand for each registered job."""
        for func, options in self._jobs:
            name = func.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=func.__doc__, description=func.__doc__
            )
            parser.set_defaults(run=func)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)

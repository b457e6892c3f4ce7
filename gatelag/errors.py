"""Exceptions raised by jobs. Most are input validation errors raised before any processing starts."""


class InputError(ValueError):
    """An input is invalid."""


class MissingInputError(InputError):
    """A table or a saved artefact does not exist."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""


class DuplicateKeyError(InputError):
    """A catalogue contains duplicate codes."""


class NotConvergedError(ArithmeticError):
    """An iterative fit did not converge within the iteration limit."""


class ConcurrentWriteError(RuntimeError):
    """Two writers tried to modify a log or a saved model concurrently. The later write was not applied."""

"""Exceptions raised by jobs when their input is unusable."""


class GridwearError(Exception):
    """Base class for all errors raised by this library."""


class MissingTableError(GridwearError):
    """A required input or stored table does not exist."""


class MissingColumnsError(GridwearError):
    """A table is missing required columns."""


class InsufficientHistoryError(GridwearError):
    """The cleaned fault log covers too short a period to model."""


class JoinCardinalityError(GridwearError):
    """A join key has duplicates on a side that was declared unique."""


class FitError(GridwearError):
    """A model cannot be fitted to the data."""


class ConvergenceError(GridwearError):
    """A fit hit its iteration limit without converging, although an optimum appears to exist."""

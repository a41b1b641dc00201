"""Exceptions that fail an entire job. Errors in a single order are recorded in the manifest instead."""


class SpotLedgerError(Exception):
    """Base class of the errors that this library raises."""


class ConfigurationError(SpotLedgerError):
    """A required rule table, option list, template or Spark setting is missing or invalid."""


class ConvergenceError(SpotLedgerError):
    """A model did not converge within the maximum number of iterations."""


class NoExportsError(SpotLedgerError):
    """The drop folder contains no export files."""

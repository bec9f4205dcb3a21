"""Registry of all queries by name, used by the CLI."""

import inspect

from wakeline.queries import (
    browsing,
    collection,
    flight_events,
    learning,
    live,
    poll_files,
    preprocessing,
    profiling,
    storage,
    training_sets,
)

_QUERY_MODULES = (
    *(collection, storage, poll_files, preprocessing, training_sets),
    *(browsing, profiling, flight_events, learning, live),
)

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

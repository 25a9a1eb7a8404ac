"""Pipeline jobs that compose operators and models into stages sharing data via a `Warehouse`."""

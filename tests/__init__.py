def _ship_by_value() -> None:
    # Clients and user functions defined in tests run in tasks; pickle them with
    # their code so workers need not import the tests.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

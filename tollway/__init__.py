"""Traffic analytics on Spark for freeway gantry-pair readings.

The library cleans raw five-minute readings, rolls them up per road segment and
hour, adds calendar, holiday and road features, ingests daily archives, and
trains and evaluates a speed classifier, all as DataFrame functions.
"""

__version__ = "0.1.0"

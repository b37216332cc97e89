"""flowfit: origin-destination flow estimation as Spark DataFrame jobs.

Given past origin-destination flows and each zone's total inflow and outflow
for a new year, flowfit estimates that year's flows per stratum (for example
age and sex).  The steps are DataFrame -> DataFrame functions:

* ``operators.margins``   infer totals for zones that publish none and build
  the fit's target margins;
* ``operators.seed``      build the seed matrix from history and align it with
  the margins;
* ``operators.ipf``       iterative proportional fitting of every stratum;
* ``operators.rounding``  repeatable rounding that keeps each stratum's total;
* ``plans``               whole jobs composed from the operators;
* ``sources``/``streaming`` reading release files and staging tables.
"""

__version__ = "0.1.0"

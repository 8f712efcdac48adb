"""DataFrame -> DataFrame operators.

Operators that learn from the data are split into a *fit* (one distributed
aggregate whose handful of statistics come back as literals) and an *apply*
(a projection that stays inside whole-stage code generation).  Repairs that
touch several columns compute every new value from the old row in a single
``withColumns``.
"""

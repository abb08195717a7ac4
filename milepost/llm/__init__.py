"""Text corpus preprocessing for language-model training.

Each operator is a module of DataFrame functions, and ``queries`` runs the operators on a directory
of tables. The rest of Milepost does not depend on this package.

Unless an operator documents otherwise, null text is treated as an empty string, duplicate rows each
get their own result, empty input produces empty output, and an added column overwrites any input
column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

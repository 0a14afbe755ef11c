"""Let-binding for reusing an intermediate value within a Column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Spark inlines an expression into every conditional branch that references it. A cleaner that
    tests an intermediate result and then uses it would evaluate each upstream regex several times,
    and applying such cleaners to a whole sheet generates a method too large for the JVM to compile.

    Both arguments are interpreted and bypass code generation. Cleaners therefore handle common
    formats on a compiled fast path, and use this function only as a fallback.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]

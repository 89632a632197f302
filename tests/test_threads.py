from threading import Barrier

from cartloom.runtime.threads import map_concurrently


def test_each_thread_inherits_an_isolated_copy_of_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def relabel(label: str) -> tuple[str, str]:
        inherited = context.getLocalProperty("label")
        context.setLocalProperty("label", label)
        barrier.wait()
        return inherited, context.getLocalProperty("label")

    context.setLocalProperty("label", "caller")
    try:
        results = map_concurrently(spark, relabel, ["a", "b"])
    finally:
        context.setLocalProperty("label", None)
    assert results == {"a": ("caller", "a"), "b": ("caller", "b")}

"""Row-level expressions and transformations. All run in the JVM and none triggers a shuffle."""

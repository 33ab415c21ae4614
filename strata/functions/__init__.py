"""Column expressions shared by the jobs. Everything here stays inside the JVM except
``name_normal_form``, a vectorized (Arrow-batched) helper for Unicode normalization."""

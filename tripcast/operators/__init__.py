"""DataFrame -> DataFrame building blocks shared by the marts, reports and streams."""

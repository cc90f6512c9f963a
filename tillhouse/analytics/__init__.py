"""Business reports and dashboard metrics computed from a ``Mart``. Revenue is item price excluding freight."""

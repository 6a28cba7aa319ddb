"""Member engagement with campaign emails and SMS: daily reports and the dashboards built on them."""

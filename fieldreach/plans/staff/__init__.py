"""Staff reports: officer rankings and worklists, daily agent activity and the management hierarchy."""

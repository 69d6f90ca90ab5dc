"""DataFrame operators of the channel job: filters, joins, groupings and ranks."""

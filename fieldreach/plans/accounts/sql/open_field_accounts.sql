SELECT * FROM ($account_table) WHERE status = 'Unpaid' AND field_allocation = 'Yes'

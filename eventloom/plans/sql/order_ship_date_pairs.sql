-- Orders joined to line items shipped within 60 days of the order date, either way.
SELECT o.o_orderkey, l.l_linenumber, o.o_orderdate, l.l_shipdate
FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey
WHERE abs(epoch_us(l.l_shipdate) - epoch_us(o.o_orderdate)) <= 60 * 86400000000

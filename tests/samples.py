"""Three small sample inputs, as rows.

Time series: ``key,time,value`` records; weighted items: ``id,weight``
records; integer triples: ``a,b,c`` lines.  Sequence numbers follow the
sample's line order.
"""

TIMESERIES = "p,4,40 p,6,20 x,2,9 y,2,5 x,1,3 y,1,7 y,3,1 x,3,6 z,1,4 z,2,8 z,3,7 z,4,0 p,1,10 p,3,60".split()

TOP10 = (
    "cat1,12 cat2,13 cat3,14 cat4,15 cat5,10 cat100,100 cat200,200 cat300,300 cat1001,1001 cat67,67 "
    "cat22,22 cat23,23 cat1000,1000 cat2000,2000 cat400,400 cat500,500 c1,1 c2,2 c3,3 c4,4 c5,555"
).split()

TRIPLES = ["1,2,3", "44,55,66"]


def as_lines(spark, lines, first_id=1, file_name="sample.txt"):
    rows = [(first_id + i, file_name, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")

"""File readers: JSON-lines posts as batch and stream, well-formed profile CSV."""

from feedscope.operators import text as T
from feedscope.sources.archive import archive_posts
from feedscope.sources.files import posts_json_stream, read_profile_csv, read_posts_json
from feedscope.streaming import jobs as J


def write_lines(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


# Made-up post envelopes, an error notice and a cut-off line.
POSTS = ['{"data":{"id":"1","text":"#a #b bad","created_at":"2026-03-06T10:00:00.123456Z"}}',
         '{"errors":[{"title":"disconnect"}]}',
         '{"data":{"id":"2","text":"#a http://x.example"}}',
         '{"data":{"id":"3","te']


def test_json_posts_batch_and_stream_agree(spark, work):
    import os
    folder = os.path.join(work, "landed")
    os.makedirs(folder)
    write_lines(os.path.join(folder, "part-1.json"), POSTS[:2])
    write_lines(os.path.join(folder, "part-2.json"), POSTS[2:])
    rows = read_posts_json(spark, folder)
    assert rows.count() == 4
    posts = archive_posts(rows)
    assert sorted(r.id for r in posts.collect()) == ["1", "2"]
    batch = {r.hashtag: r.n for r in T.hashtag_counts(posts).collect()}
    stream = posts_json_stream(spark, folder).where("data is not null").select(
        "data.id", "data.text")
    out = J.runner.run(stream.groupBy().count(), f"{work}/ck", output_mode="complete",
                       fmt="memory", name="json_posts")
    assert out is not None
    assert spark.sql("select * from json_posts").first()[0] == 2
    assert batch == {"#a": 2, "#b": 1}


def test_profile_csv_reader(spark, work):
    import os
    path = os.path.join(work, "users.csv")
    write_lines(path, ["id,screenName,tags,followersCount,friendsCount,lang,lastSeen,tweetId,friends",
                       '1,ana,[],10,3,en,1611000000000,t1,[]',
                       '2,bo,[],1.2K,n/a,en,,t2,[]'])
    rows = {r.id: r for r in read_profile_csv(spark, path).collect()}
    assert rows["1"].followersCount == 10 and rows["2"].followersCount is None
